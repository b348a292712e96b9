"""Line-level deduplication to remove boilerplate shared by many documents. Uses only built-in functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.functions.columns import let, array_or_empty
from docsheaf.llm.frames import (
    check_at_least,
    deduplicate_documents,
    skew_aware_join,
    stored,
    text_or_empty,
    join_document_attributes,
    work_tables,
)

# Use a 128-bit hash: at 10^11 lines, 64 bits would cause collisions between rare and frequent lines.
_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from every document.

    Texts are split on ``\\n``. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z. Lines shorter than ``min_length`` code points after trimming are always retained.
    Counting shuffles only hashes and positions. Each text is shuffled once, to join it with the
    positions to drop.

    Returns:
        The documents with ``n_lines``, ``dropped_lines`` (zero-based positions, ascending) and
        ``kept_text``. Existing columns with these names are replaced; all others pass through.

    A null or empty text counts as one empty line, and a text with all lines removed becomes empty.
    Each line is counted once per document. Rows with a null ``doc_id`` are dropped, and the rest
    are deduplicated by ``doc_id``, keeping the greatest text. Empty input returns no rows.
    """
    check_at_least(1, min_documents=min_documents)
    docs = deduplicate_documents(docs)
    with work_tables(docs.sparkSession) as materialize:
        line_hashes = materialize(_hash_lines(docs, min_length))
        doc_counts = line_hashes.groupBy(*_HASH_COLUMNS).agg(
            F.count_distinct("doc_id").alias("n_documents")
        )
        frequent_hashes = materialize(
            doc_counts.filter(F.col("n_documents") >= min_documents).select(
                *_HASH_COLUMNS
            )
        )
        dropped_lines = stored(
            skew_aware_join(
                line_hashes, frequent_hashes, _HASH_COLUMNS, spread="doc_id"
            )
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("position")).alias("dropped_lines"))
        )
    is_unchanged = F.col("dropped_lines").isNull()
    return join_document_attributes(docs, dropped_lines).withColumns(
        {
            "n_lines": F.size(_split_lines()).cast("long"),
            "kept_text": F.when(is_unchanged, text_or_empty()).otherwise(
                let(_split_lines(), _join_retained_lines)
            ),
            "dropped_lines": array_or_empty("dropped_lines"),
        }
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    line = F.col("line")
    # lower() is much faster than translate(), but the two are only equivalent for ASCII input.
    normalized_line = F.when(
        F.length(line) == F.octet_length(line), F.lower(line)
    ).otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))
    trimmed_lines = F.transform(
        _split_lines(), lambda raw_line: F.btrim(raw_line, F.lit(whitespace))
    )
    return (
        docs.select("doc_id", F.posexplode(trimmed_lines).alias("position", "line"))
        .filter(F.length(line) >= min_length)
        .select("doc_id", "position", normalized_line.alias("key"))
        .select(
            "doc_id",
            "position",
            *(F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS),
        )
    )


def _join_retained_lines(lines: Column) -> Column:
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines"
    )
    return F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )
