"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` blocks, so
only fingerprints that share a block are compared (Manku, Jain and Das Sarma, 2007).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.errors import SettingsError
from docsheaf.llm.components import connected_components
from docsheaf.llm.frames import (
    Materializer,
    check_at_least,
    deduplicate_documents,
    skew_aware_join,
    stored,
    texts_as_bytes,
    work_tables,
)

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 128,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if
    it is set in more than half of the text's XXH64 shingle hashes, counting repeated shingles.

    Fingerprints are deduplicated before any join. Buckets with more than ``max_bucket_size``
    fingerprints are subdivided by splitting the remaining bits into blocks. This bounds the work
    per fingerprint without missing any pairs, so the setting never affects the result.

    Returns:
        Only ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` (the smallest
        ``doc_id`` in the group).

    A text shorter than a shingle is treated as one shingle. Null, empty and blank texts have
    fingerprint 0 and are matched like any other. Rows with a null ``doc_id`` are dropped, and the
    rest are deduplicated by ``doc_id``, keeping the greatest text. Empty input returns no rows.
    """
    return _compute_groups(
        deduplicate_documents(docs), shingle_words, max_distance, max_bucket_size
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 128,
) -> DataFrame:
    """Return the document with the smallest id in each :func:`group_near_duplicates` group, unchanged."""
    docs = deduplicate_documents(docs)
    groups = _compute_groups(docs, shingle_words, max_distance, max_bucket_size)
    duplicates = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(
        duplicates.hint("shuffle_hash"),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int, max_bucket_size: int, materialize: Materializer
) -> DataFrame:
    """Return edges from each ``node`` to every smaller node (``parent``) within Hamming distance ``max_distance``.

    The ``fingerprint`` values must be distinct. An edge is emitted once per bucket the pair shares.
    """
    n_blocks, remaining_bits = max_distance + 1, _BITS
    members = nodes.withColumns(
        {"bucket": F.lit(0).cast("long"), "rest": F.col("fingerprint")}
    )
    finalized_buckets = []
    while remaining_bits >= n_blocks:
        block_bits = remaining_bits // n_blocks
        blocks = F.array(
            *(_split_block(block_index, block_bits) for block_index in range(n_blocks))
        )
        members = materialize(members.select("node", "fingerprint", F.inline(blocks)))
        oversized_buckets = materialize(
            members.groupBy("bucket").count().filter(F.col("count") > max_bucket_size)
        )
        if oversized_buckets.isEmpty():
            break
        members_with_counts = skew_aware_join(
            members, oversized_buckets, ["bucket"], spread="node", how="left"
        )
        finalized_buckets.append(
            members_with_counts.filter("count IS NULL").drop("count")
        )
        members = members_with_counts.filter("count IS NOT NULL").drop("count")
        remaining_bits -= block_bits

    candidates = reduce(DataFrame.unionByName, finalized_buckets, members).select(
        "bucket", "node", "fingerprint"
    )
    hamming_distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return (
        candidates.join(candidates.toDF("bucket", "parent", "other"), "bucket")
        .filter((F.col("parent") < F.col("node")) & (hamming_distance <= max_distance))
        .select("node", "parent")
    )


def _compute_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    check_at_least(1, shingle_words=shingle_words, max_bucket=max_bucket_size)
    if not 0 <= max_distance < _BITS:
        raise SettingsError(
            f"max_distance must be from 0 to {_BITS - 1}, not {max_distance}"
        )
    with work_tables(docs.sparkSession) as materialize:
        fingerprint_partition = partial(_fingerprint_batches, words=shingle_words)
        fingerprints = materialize(
            texts_as_bytes(docs).mapInArrow(
                fingerprint_partition, "doc_id long, fingerprint long"
            )
        )
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        roots = connected_components(
            find_near_duplicate_pairs(
                nodes, max_distance, max_bucket_size, materialize
            ),
            materialize,
        )
        component_labels = materialize(
            nodes.join(roots, "node", "left").select(
                "fingerprint", F.coalesce("parent", "node").alias("component_id")
            )
        )
        labelled_docs = skew_aware_join(
            fingerprints, component_labels, ["fingerprint"], spread="doc_id"
        )
        return stored(labelled_docs.select("doc_id", "fingerprint", "component_id"))


def _split_block(block_index: int, block_bits: int) -> Column:
    """Hash one block of ``rest`` into a sub-bucket of the current bucket and return it with the remaining bits."""
    rest = F.col("rest")
    low_mask = (1 << block_index * block_bits) - 1
    block_value = F.shiftleft(
        F.shiftrightunsigned(rest, block_index * block_bits), _BITS - block_bits
    )
    high_bits = F.shiftrightunsigned(rest, block_bits).bitwiseAND(~low_mask)
    return F.struct(
        F.xxhash64("bucket", F.lit(block_index), block_value).alias("bucket"),
        high_bits.bitwiseOR(rest.bitwiseAND(low_mask)).alias("rest"),
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [fingerprint(text.as_py(), words) for text in batch["text"]]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": pa.array(fingerprints, "int64")}
        )
