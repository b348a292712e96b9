"""Validate requested fields against the fields present in the documents."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from difflib import get_close_matches

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docsheaf.errors import MissingFieldError, check_choice
from docsheaf.functions.columns import array_or_empty
from docsheaf.functions.json_trees import document_fields
from docsheaf.functions.nested import leaf_types
from docsheaf.operators.hits import prune_indices
from docsheaf.runtime import checkpoint_rows

log = logging.getLogger(__name__)

# Metadata fields that can be requested even though they are not part of the document body.
BUILT_IN_FIELDS = [
    "_all",
    "_analyzer",
    "_boost",
    "_id",
    "_index",
    "_parent",
    "_routing",
    "_size",
    "_source",
    "_timestamp",
    "_ttl",
    "_type",
    "_uid",
]
MAX_EDITS = 2
MISSING_FIELD_POLICIES = ("ignore", "warn", "strict")

_SIGNATURE_LENGTH = 16
_FIELDS_IN_MESSAGE = 20


def audit_fields(
    documents: DataFrame, requests: DataFrame, policy: str = "warn"
) -> DataFrame:
    """Return the ``status`` and ``suggestions`` for each requested ``_index`` and ``field_path``.

    The status is ``builtin``, ``found`` or ``missing``. Suggestions for a missing field are the
    known paths with the smallest edit distance (at most two), by full path or last segment.

    Args:
        policy: ``warn`` logs missing fields and ``strict`` raises an error. ``ignore`` skips the
            document scan and returns the status ``unchecked``.
    """
    check_choice("audit policy", policy, MISSING_FIELD_POLICIES)
    path = F.col("field_path")
    requests = (
        requests.select("_index", "field_path").filter(path.isNotNull()).distinct()
    )
    if policy == "ignore":
        empty_array = F.array().cast("array<string>")
        return requests.withColumns(
            {"status": F.lit("unchecked"), "suggestions": empty_array}
        )

    known_paths = (
        prune_indices(documents, requests)
        .select("_index", F.inline(document_fields(F.col("_source"))))
        .select("_index", "path")
        .distinct()
    )
    status = (
        F.when(path.isin(BUILT_IN_FIELDS), "builtin")
        .when(F.array_contains("nearest", path), "found")
        .otherwise("missing")
    )
    audit = checkpoint_rows(
        requests.join(
            _find_nearest_paths(requests, known_paths), ["_index", "field_path"], "left"
        )
        .withColumn("status", status)
        .withColumn(
            "suggestions",
            array_or_empty(F.when(F.col("status") == "missing", F.col("nearest"))),
        )
        .drop("nearest")
    )
    missing = audit.filter(F.col("status") == "missing").orderBy("_index", "field_path")
    examples = missing.take(_FIELDS_IN_MESSAGE)
    n_omitted = (
        missing.count() - len(examples) if len(examples) == _FIELDS_IN_MESSAGE else 0
    )
    suggestions = {
        f"{row.field_path!r} in {row['_index']}": row.suggestions for row in examples
    }
    _report_missing_fields(suggestions, policy, n_omitted)
    return audit


def report_unknown_path(schema: StructType, path: str, policy: str) -> None:
    """Apply the missing-field policy to a path not in the schema, suggesting close matches."""
    close_matches = get_close_matches(path, [leaf for leaf, _ in leaf_types(schema)])
    _report_missing_fields({repr(path): close_matches}, policy)


def _report_missing_fields(
    suggestions: Mapping[str, list[str]], policy: str, n_omitted: int = 0
) -> None:
    """Log a warning or raise an error for any missing fields, depending on the policy."""
    if not suggestions or policy == "ignore":
        return
    details = [
        f"{field} (perhaps {' or '.join(paths[:3])})" if paths else field
        for field, paths in suggestions.items()
    ]
    suffix = (
        f" and {n_omitted} more, {len(details) + n_omitted} in all" if n_omitted else ""
    )
    message = f"no document has {', '.join(details)}{suffix}"
    if policy == "strict":
        raise MissingFieldError(message)
    log.warning(message)


def _find_nearest_paths(requests: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Fuzzy-match requests to known paths, joining on deletion signatures to avoid a cross join."""
    spellings = F.array_distinct(F.array("path", F.substring_index("path", ".", -1)))
    known_paths = known_paths.withColumn("spelling", F.explode(spellings))
    distance = F.levenshtein("field_path", "spelling", MAX_EDITS)
    paths_by_distance = [
        F.sort_array(F.collect_set(F.when(F.col("distance") == edits, F.col("path"))))
        for edits in range(MAX_EDITS + 1)
    ]
    nearest = F.get(
        F.filter(F.array(*paths_by_distance), lambda paths: F.array_size(paths) > 0), 0
    )
    return (
        known_paths.withColumn(
            "signature", F.explode(_deletion_signatures(F.col("spelling")))
        )
        .join(
            requests.withColumn(
                "signature", F.explode(_deletion_signatures(F.col("field_path")))
            ),
            ["_index", "signature"],
        )
        .withColumn("distance", distance)
        .groupBy("_index", "field_path")
        .agg(nearest.alias("nearest"))
    )


def _deletion_signatures(text: Column) -> Column:
    """Generate all variants of a string's suffix with up to two characters deleted.

    Two strings within an edit distance of two always share a signature, so no match is missed.
    The suffix is used because that is where sibling paths differ.
    """

    def generate_deletions(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions, lambda position: F.overlay(variant, F.lit(""), position, 1)
        )

    variants = F.array(F.right(text, F.lit(_SIGNATURE_LENGTH)))
    for _ in range(MAX_EDITS):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return variants
