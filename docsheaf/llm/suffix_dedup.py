"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

A *window* is a substring of ``min_bytes`` bytes. A distributed sort of all suffixes would shuffle
many times the corpus size, so the suffix array is built in independent shards, and only for
suffixes whose window could be a duplicate:

1. Parse all texts into phrases and count them. A window that contains a unique phrase cannot be a
   duplicate, which rules out most of a typical corpus.
2. Key each remaining window by its *anchor* (minimizer), the minimum hash of its short substrings,
   so equal windows have equal anchors. Consecutive windows with the same anchor are shuffled as
   one *segment*.
3. Partition segments by anchor. They are highly repetitive, so each task sorts their suffixes
   using the suffix arrays of their dictionary and parse. Equal windows end up adjacent.
4. Salt skewed anchors across several shards. Each of these shards also emits a 128-bit digest per
   distinct window, which is used to find cross-shard duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.functions.columns import let, array_or_empty
from docsheaf.llm.batches import (
    lengths_to_offsets,
    iter_byte_slices,
    binary_to_buffers,
    segment_indices,
    concat_ranges,
    run_offsets,
    split_segments,
    chunk_text_batches,
    rebatch_by_group,
)
from docsheaf.llm.frames import (
    Materializer,
    check_at_least,
    deduplicate_documents,
    skew_aware_join,
    stored,
    text_or_empty,
    texts_as_bytes,
    join_document_attributes,
    work_tables,
)
from docsheaf.llm.suffix_arrays import (
    argsort_suffixes,
    parse,
    prefix_intervals,
    rolling_hashes,
)

_PHRASES_PER_WINDOW = 8
_ANCHOR_BYTES = 32
_WINDOWS_PER_SEGMENT = 4096
_CHUNK_BYTES = 2**18


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 2**17
) -> DataFrame:
    """Remove all substrings of at least ``min_bytes`` bytes that occur more than once.

    Texts are compared as UTF-8 bytes. Every occurrence is removed, including overlapping ones and
    those within a single document. Matches never cross documents and are based only on the input.
    ``shard_bytes`` sets how much text a task sorts per anchor; it does not affect the result.

    Returns:
        The documents with ``removed`` (merged byte ranges, as ``start`` and exclusive ``end``),
        ``kept_bytes`` (the exact remaining bytes, which may split a character) and
        ``kept_text`` (valid text, where a character is kept exactly when its first byte is).
        Existing columns with these names are replaced; all others pass through.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with a
    null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the greatest
    text. Empty input produces no rows.
    """
    check_at_least(2, min_bytes=min_bytes, shard_bytes=shard_bytes)
    docs = deduplicate_documents(docs)
    processor = _WindowProcessor(min_bytes)
    texts = texts_as_bytes(docs).filter(F.length("text") >= min_bytes)
    with work_tables(docs.sparkSession) as materialize:
        segments = materialize(
            join_document_attributes(
                texts, materialize(_find_unique_phrases(texts, processor))
            ).mapInArrow(
                processor.segments, "anchor long, doc_id long, start long, text binary"
            )
        )
        removed_spans = stored(
            _merge_overlapping_spans(
                _find_repeated_spans(segments, processor, shard_bytes, materialize)
            )
        )

    text_bytes = text_or_empty().cast("binary")
    return (
        join_document_attributes(docs, removed_spans)
        .withColumn("removed", array_or_empty("removed"))
        .withColumn(
            "kept_bytes",
            let(text_bytes, lambda raw: _remaining_text(raw, False)).cast("binary"),
        )
        .withColumn(
            "kept_text", let(text_bytes, lambda raw: _remaining_text(raw, True))
        )
    )


def _find_unique_phrases(texts: DataFrame, processor: _WindowProcessor) -> DataFrame:
    """Return, per document, the packed spans of phrases that occur only once in the corpus.

    A hash collision can only hide a unique phrase, which adds work but does not affect correctness.
    """
    return (
        texts.mapInArrow(processor.phrases, "phrase long, doc_id long, place long")
        .groupBy("phrase")
        .agg(
            F.count("*").alias("n"),
            *(F.min(name).alias(name) for name in ("doc_id", "place")),
        )
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("singles"))
    )


def _find_repeated_spans(
    segments: DataFrame,
    processor: _WindowProcessor,
    shard_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return document spans, possibly overlapping, that cover exactly the repeated windows."""
    n_shards = F.ceil(F.sum(F.length("text")) / shard_bytes).alias("n_shards")
    skewed_anchors = materialize(
        segments.groupBy("anchor").agg(n_shards).filter("n_shards > 1")
    )
    shard = F.coalesce(F.pmod(F.xxhash64("doc_id", "start"), "n_shards") + 1, F.lit(0))
    spans = materialize(
        skew_aware_join(
            segments, skewed_anchors, ["anchor"], spread="doc_id", how="left"
        )
        .select("anchor", shard.alias("shard"), "doc_id", "start", "text")
        .repartition("anchor", "shard")
        .sortWithinPartitions("anchor", "shard")
        .mapInArrow(
            processor.repeats, "doc_id long, start long, end long, digest binary"
        )
    )
    window_digests = spans.filter("digest IS NOT NULL")
    duplicate_digests = (
        window_digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    cross_shard_spans = skew_aware_join(
        window_digests, duplicate_digests, ["digest"], spread="doc_id"
    )
    return spans.filter("digest IS NULL").unionByName(cross_shard_spans)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """
    sorted_endpoints = spans.groupBy("doc_id").agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end"))
    )
    prev_ends = F.array_prepend("end", F.lit(-1).cast("long"))
    next_starts = F.array_append(F.slice("start", 2, F.size("start")), F.lit(2**62))
    starts = F.zip_with(
        "start", prev_ends, lambda start, end: F.when(start > end, start)
    )
    ends = F.zip_with(next_starts, "end", lambda start, end: F.when(start > end, end))
    merged = F.arrays_zip(
        F.array_compact(starts).alias("start"), F.array_compact(ends).alias("end")
    )
    return sorted_endpoints.select("doc_id", merged.alias("removed"))


def _remaining_text(text_bytes: Column, align_to_chars: bool) -> Column:
    def align_offset(position: Column) -> Column:
        if not align_to_chars:
            return position
        # Skip UTF-8 continuation bytes (0x80 to 0xBF).
        continuation_hex = F.regexp_extract(
            F.hex(F.substring(text_bytes, position + 1, 3)), "^([89AB].)*", 0
        )
        return position + F.shiftright(F.length(continuation_hex), 1)

    fragments = F.zip_with(
        F.transform(
            F.array_prepend("removed.end", F.lit(0).cast("long")), align_offset
        ),
        F.transform(
            F.array_append("removed.start", F.length(text_bytes).cast("long")),
            align_offset,
        ),
        lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
            "string"
        ),
    )
    return F.array_join(fragments, "")


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side ``mapInArrow`` steps for a fixed window length."""

    length: int

    @property
    def phrase_bytes(self) -> int:
        return max(self.length // _PHRASES_PER_WINDOW, 2)

    def phrases(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the hash and packed (start, length) of each phrase between two triggers."""
        for docs in chunk_text_batches(batches, _CHUNK_BYTES):
            data, offsets = binary_to_buffers(docs["text"])
            *columns, is_between_triggers = parse(data, offsets, self.phrase_bytes)
            starts, ends, text_indices = (
                values[is_between_triggers] for values in columns
            )
            hashes = map(xxhash.xxh3_64_intdigest, iter_byte_slices(data, starts, ends))
            yield pa.record_batch(
                {
                    "phrase": np.fromiter(hashes, np.uint64).view(np.int64),
                    "doc_id": docs["doc_id"].take(text_indices),
                    "place": (starts - offsets[text_indices]) << 32 | (ends - starts),
                }
            )

    def segments(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each window that contains no unique phrase to exactly one segment."""
        for docs in chunk_text_batches(batches, _CHUNK_BYTES):
            data, offsets = binary_to_buffers(docs["text"])
            run_starts, counts = self._open_windows(docs["singles"], offsets)
            if not len(run_starts):
                continue
            sizes = counts + self.length - 1
            run_data = np.frombuffer(
                b"".join(iter_byte_slices(data, run_starts, run_starts + sizes)),
                np.uint8,
            )
            anchors = self._anchors(run_data)[
                concat_ranges(lengths_to_offsets(sizes)[:-1], counts)
            ]
            segment_offsets = split_segments(
                run_offsets(anchors, np.repeat(run_starts, counts)),
                _WINDOWS_PER_SEGMENT,
            )
            starts = concat_ranges(run_starts, counts)[segment_offsets[:-1]]
            ends = starts + np.diff(segment_offsets) + self.length - 1
            text_indices = segment_indices(offsets, starts)
            yield pa.record_batch(
                {
                    "anchor": anchors[segment_offsets[:-1]].view(np.int64),
                    "doc_id": docs["doc_id"].take(text_indices),
                    "start": starts - offsets[text_indices],
                    "text": pa.array(iter_byte_slices(data, starts, ends), pa.binary()),
                }
            )

    def repeats(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield repeated spans (null digest) and digests of salted anchors' distinct windows."""
        for segments in rebatch_by_group(batches, ["anchor", "shard"], _CHUNK_BYTES):
            suffix_array = _ShardSuffixArray(segments, self)
            yield suffix_array.repeated_spans()
            if segments["shard"].to_numpy().any():
                yield suffix_array.digests()

    def _open_windows(
        self, unique_phrases: pa.ListArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start position and window count of each run of candidate windows.

        A window is excluded if it fully contains a unique phrase or the two bytes around a text
        boundary.
        """
        packed_spans = unique_phrases.flatten().to_numpy()
        phrases_per_text = unique_phrases.value_lengths().fill_null(0).to_numpy()
        phrase_starts = (packed_spans >> 32) + np.repeat(offsets[:-1], phrases_per_text)
        starts = np.sort(np.concatenate([phrase_starts, offsets - 1]))
        ends = np.sort(
            np.concatenate([phrase_starts + (packed_spans & 0xFFFFFFFF), offsets + 1])
        )
        counts = np.minimum(starts[1:], ends[1:] - 1 - self.length) - starts[:-1]
        return starts[:-1][counts > 0] + 1, counts[counts > 0]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        width = min(_ANCHOR_BYTES, 1 << self.length.bit_length() - 2)
        min_hashes = rolling_hashes(data, width)
        span = 1
        target_span = self.length - width + 1
        while span < target_span:
            step = min(span, target_span - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes


class _ShardSuffixArray:
    """Suffix array over the windows in a batch of segments, deduplicated before sorting."""

    def __init__(self, segments: pa.RecordBatch, processor: _WindowProcessor):
        encoded = segments["text"].dictionary_encode()
        data, offsets = binary_to_buffers(encoded.dictionary)
        positions = concat_ranges(offsets[:-1], np.diff(offsets) - processor.length + 1)
        self._segments = segments
        self._text_of_row = encoded.indices.to_numpy()
        self._data = data
        self._bounds = offsets
        self._length = processor.length
        self._suffixes = positions[
            argsort_suffixes(data, offsets, positions, processor.phrase_bytes)
        ]
        self._intervals = prefix_intervals(data, self._suffixes, processor.length)

    def repeated_spans(self) -> pa.RecordBatch:
        """Return spans of windows repeated in this batch, for each segment containing them."""
        copies = np.repeat(np.bincount(self._text_of_row), np.diff(self._bounds))
        occurrences = np.add.reduceat(copies[self._suffixes], self._intervals[:-1])
        repeated = np.sort(
            self._suffixes[np.repeat(occurrences > 1, np.diff(self._intervals))]
        )
        runs = run_offsets(repeated - np.arange(len(repeated)))
        run_starts = repeated[runs[:-1]]
        lengths = np.diff(runs) + self._length - 1

        text_run_offsets = np.searchsorted(run_starts, self._bounds)
        runs_per_row = np.diff(text_run_offsets)[self._text_of_row]
        rows = np.repeat(np.arange(len(runs_per_row)), runs_per_row)
        run_indices = concat_ranges(text_run_offsets[self._text_of_row], runs_per_row)
        return self._placed(
            rows,
            run_starts[run_indices],
            lengths[run_indices],
            pa.nulls(len(rows), pa.binary()),
        )

    def digests(self) -> pa.RecordBatch:
        """Return the digest and one occurrence of each distinct window with a salted anchor."""
        _, first_row_by_text = np.unique(self._text_of_row, return_index=True)
        starts = np.sort(self._suffixes[self._intervals[:-1]])
        rows = first_row_by_text[segment_indices(self._bounds, starts)]
        is_salted = self._segments["shard"].to_numpy()[rows] > 0
        rows, starts = rows[is_salted], starts[is_salted]
        digests = map(
            xxhash.xxh3_128_digest,
            iter_byte_slices(self._data, starts, starts + self._length),
        )
        return self._placed(rows, starts, self._length, pa.array(digests, pa.binary()))

    def _placed(
        self,
        rows: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray | int,
        digests: pa.Array,
    ) -> pa.RecordBatch:
        """Map spans in the deduplicated buffer to document offsets for the given segment rows."""
        offsets = positions - self._bounds[self._text_of_row[rows]]
        starts = self._segments["start"].to_numpy()[rows] + offsets
        columns = [
            self._segments["doc_id"].take(rows),
            starts,
            starts + lengths,
            digests,
        ]
        return pa.record_batch(columns, names=["doc_id", "start", "end", "digest"])
