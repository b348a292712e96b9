"""Recursive operations on JSON documents of arbitrary depth: list, prune and merge fields.

Spark SQL expressions cannot recurse, so these functions run in Python on Arrow batches. They
process one document at a time and leave all grouping and joining to Spark.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import batched, chain, groupby, repeat
from json.encoder import encode_basestring_ascii

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from docsheaf.functions.dates import MIN_EPOCH_MILLIS, ISO_PATTERN, MAX_EPOCH_MILLIS
from docsheaf.functions.patterns import FieldFilter, Globs
from docsheaf.functions.text import BOOLEAN_PATTERN, JSON_NUMBER_PATTERN

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ISO_RE = re.compile(ISO_PATTERN)
_TEXT_FORMS_RE = re.compile(
    r"(?P<long_text>-?(?:0|[1-9][0-9]*))"
    rf"|(?P<double_text>{JSON_NUMBER_PATTERN})"
    rf"|(?P<boolean_text>{BOOLEAN_PATTERN})"
    r"|(?P<blank_text>[ \t\r\n]*)"
)
# Matches numbers that VARIANT would round: too many digits for a decimal or a double.
_HIGH_PRECISION_NUMBER_PATTERN = (
    r"[:,\[]\s*+-?(?:[0-9.]{39}|[0-9.]{16,}+[eE]|[0-9.]++[eE][+-]?[0-9]{3})"
)
_ROWS_PER_BATCH = 10_000
# The JSON parser's nesting limit is far lower, so traversing a parsed document cannot exceed this.
_RECURSION_LIMIT = 100_000


def document_fields(text: Column, text_forms: bool = False) -> Column:
    """List a document's fields: one entry per dotted path and kind, in order of first appearance.

    Kinds are ``object``, ``boolean``, ``long``, ``double``, ``date`` and ``string``; the kind is
    null for nulls and empty arrays. Array elements share the path of their array, and
    ``array_depth`` is their maximum array nesting depth. With ``text_forms``, strings that
    represent other types are classified as ``long_text``, ``double_text``, ``boolean_text`` or
    ``blank_text``. Returns null if the text is not a JSON object.
    """

    def list_fields(document: dict | None) -> list | None:
        if document is None:
            return None
        stats: dict[tuple, tuple] = {}
        _collect_field_stats(document.items(), "", 0, text_forms, stats)
        return list(stats.values())

    entry_type = "struct<path:string,kind:string,n_values:bigint,array_depth:int>"
    return _make_document_udf(list_fields, f"array<{entry_type}>")(text)


def profile_fields(text: Column, skipped_paths: Globs, opaque_paths: Globs) -> Column:
    """Count values (``n_values``) per ``pointer``, ``form`` and array ``depth`` for type inference.

    Forms refine the kinds of :func:`document_fields`. ``millis`` is an integer in the valid epoch
    range, ``nothing`` is null, blank or an empty array, and ``ragged`` is an array with elements at
    different depths. A number that overflows every numeric type counts as a ``string``.
    ``skipped_paths`` are omitted, and objects at ``opaque_paths`` are not traversed. Unlike a dotted
    path, a JSON pointer distinguishes a member named ``a.b`` from the member ``b`` of ``a``.
    """
    is_skipped = skipped_paths.regex.fullmatch
    is_opaque = opaque_paths.regex.fullmatch

    def visit(
        members: dict, prefix: str, parent_pointer: str, entries: list[tuple]
    ) -> None:
        for name, value in members.items():
            if is_skipped(path := prefix + name):
                continue
            pointer = (
                parent_pointer
                + "/"
                + _sanitize_surrogates(name).replace("~", "~0").replace("/", "~1")
            )
            elements, depth = (
                _flatten_array(value) if type(value) is list else ((value,), 0)
            )
            for element in elements or (None,):
                entries.append((pointer, _classify_value(element, depth), depth))
                if type(element) is dict and not is_opaque(path):
                    visit(element, path + ".", pointer, entries)

    def count_forms(document: dict | None) -> list[tuple]:
        entries: list[tuple] = []
        visit(document or {}, "", "", entries)
        return [(*entry, count) for entry, count in Counter(entries).items()]

    entry_type = "struct<pointer:string,form:string,depth:int,n_values:bigint>"
    return _make_document_udf(count_forms, f"array<{entry_type}>")(text)


def extract_values_lossless(text: Column, paths: Sequence[str]) -> Column:
    """Extract the JSON text at each dotted path, preserving numeric literals exactly.

    Like the next two functions, this returns null unless the document contains a number that
    VARIANT would round. All other documents stay in the JVM.
    """

    def extract_value(value: object, path: str) -> str:
        for name in path.split("."):
            value = value.get(name) if type(value) is dict else None
        return _dump_json(value)

    return _apply_if_high_precision(
        text, lambda d: [extract_value(d, path) for path in paths], "array<string>"
    )


def drop_member_lossless(text: Column, member: str) -> Column:
    """Drop one top-level member from the document."""
    return _apply_if_high_precision(
        text, lambda d: _dump_json({k: d[k] for k in d if k != member}), "string"
    )


def select_mapped_lossless(text: Column, mapping: StructType) -> Column:
    """Project the document onto the struct fields of the ``mapping`` schema."""

    def project(value: object, data_type: DataType) -> object:
        if type(value) is not dict or not isinstance(data_type, StructType):
            return value
        return {
            f.name: project(value[f.name], f.dataType)
            for f in data_type
            if f.name in value
        }

    return _apply_if_high_precision(
        text, lambda document: _dump_json(project(document, mapping)), "string"
    )


def prune_json(text: Column, field_filter: FieldFilter) -> Column:
    """Filter a document's leaves and return a struct of ``doc``, ``kept_paths`` and ``n_leaves``.

    Objects and arrays with no remaining leaves are dropped.
    """
    is_included = field_filter.include.regex.fullmatch
    is_excluded = field_filter.exclude.regex.fullmatch
    dropped = Ellipsis

    def prune_members(members: dict, prefix: str, leaf_paths: list[str]) -> dict:
        pruned = [
            (name, prune_value(value, prefix + name, leaf_paths))
            for name, value in members.items()
            if not is_excluded(prefix + name)
        ]
        return {name: value for name, value in pruned if value is not dropped}

    def prune_value(value: object, path: str, leaf_paths: list[str]) -> object:
        if type(value) is dict:
            return prune_members(value, path + ".", leaf_paths) or dropped
        if type(value) is list:
            pruned = [prune_value(element, path, leaf_paths) for element in value]
            return [element for element in pruned if element is not dropped] or dropped
        if not is_included(path):
            return dropped
        leaf_paths.append(_sanitize_surrogates(path))
        return value

    def prune_document(document: dict | None) -> tuple:
        leaf_paths: list[str] = []
        pruned = prune_members(document or {}, "", leaf_paths)
        return _dump_json(pruned), sorted(set(leaf_paths)), len(leaf_paths)

    return _make_document_udf(
        prune_document, "struct<doc:string,kept_paths:array<string>,n_leaves:int>"
    )(text)


def apply_patches(text: Column, patches: Column) -> Column:
    """Deep-merge an array of JSON objects into a document in order; null if the array is null.

    Two objects are merged member by member. In all other cases the new value overwrites the old
    one. Text that is not a JSON object is treated as an empty object.
    """

    @F.arrow_udf("string")
    def patch_documents(texts: pa.Array, patch_lists: pa.Array) -> pa.Array:
        parse = _make_object_parser()

        def patch_document(document_json: str | None, changes: list[str]) -> str:
            document = parse(document_json) or {}
            for change in changes:
                _deep_merge(document, parse(change) or {})
            return _dump_json(document)

        pairs = zip(_as_list(texts), patch_lists.to_pylist())
        results = [
            None if changes is None else patch_document(text, changes)
            for text, changes in pairs
        ]
        return pa.array(results, pa.string())

    return patch_documents(text, patches)


def squash_patch_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Squash each run of patches into at most two with the same effect on any document.

    Intended for ``mapInArrow``. The last input column is the patch and the others form the run
    key. Rows must be sorted by run key, then by write order. Each run yields one row whose last
    column is the ``_patches`` list. Runs are streamed rather than buffered in memory.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    schema = pa.schema(
        [*list(first_batch.schema)[:-1], pa.field("_patches", pa.list_(pa.string()))]
    )
    rows = chain.from_iterable(
        zip(*map(_as_list, batch.columns)) for batch in chain([first_batch], batches)
    )
    parse = _make_object_parser()
    squashed_rows = (
        (*run_key, _squash_patches((row[-1] for row in run_rows), parse))
        for run_key, run_rows in groupby(rows, key=lambda row: row[:-1])
    )
    for chunk in batched(squashed_rows, _ROWS_PER_BATCH):
        yield pa.record_batch([list(values) for values in zip(*chunk)], schema=schema)


def _squash_patches(patches: Iterator[str], parse: Callable) -> list[str]:
    """Squash multiple patches into a reset patch and a merged patch; return a single one as is.

    Merging alone is not enough: ``{"a":null}`` followed by ``{"a":{"x":1}}`` must also drop the
    stored ``a.y``. The reset patch therefore first sets every overwritten path to null.
    """
    first, second = next(patches), next(patches, None)
    if second is None:
        return [first]
    reset_patch: dict = {}
    merged_patch: dict = {}
    for text in chain([first, second], patches):
        patch = parse(text) or {}
        _record_overwrites(reset_patch, patch)
        _deep_merge(merged_patch, patch)
    return [_dump_json(reset_patch), _dump_json(merged_patch)]


def _record_overwrites(reset_patch: dict, patch: dict) -> None:
    for name, value in patch.items():
        if type(value) is not dict:
            reset_patch[name] = None
        elif reset_patch.setdefault(name, {}) is not None:
            _record_overwrites(reset_patch[name], value)


def _deep_merge(document: dict, patch: dict) -> None:
    for name, value in patch.items():
        if type(value) is dict and type(document.get(name)) is dict:
            _deep_merge(document[name], value)
        else:
            document[name] = value


class _RawDecimal(str):
    """A number with a fraction or exponent, stored as its source text to avoid precision loss."""


_KIND_BY_TYPE = {
    dict: "object",
    bool: "boolean",
    int: "long",
    _RawDecimal: "double",
    str: "string",
}


def _collect_field_stats(
    members: Iterable, prefix: str, depth: int, text_forms: bool, stats: dict
) -> None:
    """Update ``stats`` from (name, value) pairs. Array elements are treated as unnamed members."""
    for name, value in members:
        path, value_type = prefix + name, type(value)
        if value_type is list and value:
            _collect_field_stats(
                zip(repeat(""), value), path, depth + 1, text_forms, stats
            )
            continue
        kind = _KIND_BY_TYPE.get(value_type)
        if value_type is str and (text_forms or "-" in value):
            kind = _classify_string(value, text_forms)
        existing = stats.get((path, kind))
        if existing is None:
            stats[path, kind] = (
                path if path.isascii() else _sanitize_surrogates(path),
                kind,
                1,
                depth,
            )
        else:
            stats[path, kind] = (
                existing[0],
                kind,
                existing[2] + 1,
                max(existing[3], depth),
            )
        if value_type is dict:
            _collect_field_stats(value.items(), path + ".", 0, text_forms, stats)


def _flatten_array(array: list) -> tuple[list, int]:
    """Drop nulls and flatten levels that contain only arrays; return the elements and depth."""
    depth = 1
    while (array := [item for item in array if item is not None]) and set(
        map(type, array)
    ) == {list}:
        array, depth = list(chain.from_iterable(array)), depth + 1
    return array, depth


def _classify_value(value: object, depth: int) -> str:
    form = _KIND_BY_TYPE.get(type(value)) or ("nothing" if value is None else "ragged")
    if form == "string":
        form = _classify_string(value, True)
    if form == "blank_text":
        return "string" if depth else "nothing"
    if form == "long" and MIN_EPOCH_MILLIS <= value <= MAX_EPOCH_MILLIS:
        return "millis"
    if form in ("long", "long_text"):
        return (
            form
            if len(str(value)) <= 20 and -(2**63) <= int(value) < 2**63
            else "string"
        )
    return (
        "string"
        if form in ("double", "double_text") and math.isinf(float(value))
        else form
    )


def _classify_string(text: str, text_forms: bool) -> str:
    if _ISO_RE.fullmatch(text) and _is_valid_timestamp(text):
        return "date"
    form_match = text_forms and _TEXT_FORMS_RE.fullmatch(text)
    return form_match.lastgroup if form_match else "string"


def _is_valid_timestamp(iso_text: str) -> bool:
    try:
        timestamp = datetime.fromisoformat(iso_text)
        if timestamp.tzinfo is not None:
            timestamp.astimezone(timezone.utc)
    except (ValueError, OverflowError):
        return False
    return True


def _as_list(values: pa.Array) -> list:
    """Convert strings or non-null integers to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _sanitize_surrogates(path: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return path.encode(errors="replace").decode()


def _dump_json(value: object) -> str:
    if type(value) is str:
        return encode_basestring_ascii(value)
    if type(value) is dict:
        members = [
            f"{_dump_json(name)}:{_dump_json(member)}" for name, member in value.items()
        ]
        return "{" + ",".join(members) + "}"
    if type(value) is list:
        return "[" + ",".join([_dump_json(element) for element in value]) + "]"
    return str(value) if type(value) in (int, _RawDecimal) else json.dumps(value)


def _make_object_parser() -> Callable[[str | None], dict | None]:
    """Build a strict parser that returns None unless the input is exactly one JSON object."""

    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        members = dict(pairs)
        if len(members) != len(pairs):
            raise ValueError("a member name occurs twice")
        return members

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    decoder = json.JSONDecoder(
        object_pairs_hook=reject_duplicate_keys,
        parse_float=_RawDecimal,
        parse_constant=reject_constant,
    )
    sys.setrecursionlimit(max(sys.getrecursionlimit(), _RECURSION_LIMIT))

    def parse(text: str | None) -> dict | None:
        try:
            value = decoder.decode(text) if text else None
        except (ValueError, RecursionError):
            return None
        return value if type(value) is dict else None

    return parse


def _apply_if_high_precision(
    text: Column, func: Callable[[dict], object], ddl_type: str
) -> Column:
    document_udf = _make_document_udf(
        lambda doc: None if doc is None else func(doc), ddl_type
    )
    return document_udf(F.when(text.rlike(_HIGH_PRECISION_NUMBER_PATTERN), text))


def _make_document_udf(
    func: Callable[[dict | None], Iterable | None], ddl_type: str
) -> Callable:
    """Build an Arrow UDF that applies ``func`` to each parsed document."""
    spark_type = DataType.fromDDL(ddl_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def walk_documents(texts: pa.Array) -> pa.Array:
        parse = _make_object_parser()
        return pa.array([func(parse(text)) for text in _as_list(texts)], arrow_type)

    return walk_documents
