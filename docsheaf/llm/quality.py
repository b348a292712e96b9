"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.functions.columns import with_column_computed_once
from docsheaf.llm.batches import (
    buffers_to_binary,
    binary_to_buffers,
    segment_indices,
    chunk_slices,
    split_segments,
    chunk_text_batches,
)
from docsheaf.llm.crf import fit, marginals
from docsheaf.llm.frames import (
    bounded_sample,
    check_at_least,
    text_or_empty,
    work_tables,
)
from docsheaf.llm.line_features import (
    N_FEATURES,
    extract_line_features,
    add_context_features,
)

MAX_CHAIN_LINES = 32

_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF. It has about a hundred parameters, regardless of corpus size."""

    centres: list[float]
    scales: list[float]
    weights: list[float]
    coupling: float

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> QualityModel:
        return cls(**json.loads(text))

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the document score and per-line scores for each text."""
        features, line_lengths, offsets = extract_line_features(texts)
        inputs = add_context_features((features - self.centres) / self.scales, offsets)
        # Use a row-wise sum: unlike a matrix product, its result is independent of the rest of the batch.
        good_probs = marginals(
            (inputs * self.weights).sum(axis=1), self.coupling, offsets
        )
        good_bytes, total_bytes = np.add.reduceat(
            [good_probs * line_lengths, line_lengths], offsets[:-1], axis=1
        )
        line_scores = pa.ListArray.from_arrays(
            offsets.astype(np.int32), good_probs.astype(np.float32)
        )
        columns = [(good_bytes / total_bytes).clip(0, 1), line_scores]
        return pa.StructArray.from_arrays(columns, ["score", "line_scores"])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    penalty: float = 1.0,
    iterations: int = 200,
) -> QualityModel:
    """Fit a quality model on ``labels``, which map ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad).

    Each line inherits its document's label. Training uses a bounded sample: at most
    ``max_examples`` labelled documents are split into chains of up to ``MAX_CHAIN_LINES`` lines,
    and the features of at most ``max_examples`` chains are collected for fitting.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. A document with
    conflicting labels is treated as bad. Documents are deduplicated by ``doc_id``, keeping the
    greatest text. With no training examples, the model scores every text 0.5.
    """
    check_at_least(1, max_examples=max_examples)
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("long").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    with work_tables(docs.sparkSession) as materialize:
        sampled_labels = bounded_sample(
            materialize(doc_labels), ["doc_id"], max_examples
        )
        chains = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy(F.col("doc_id").cast("long").alias("doc_id"), "quality")
            .agg(F.max("text").alias("text"))
            .withColumn("text", _newline_terminated_text())
            .mapInArrow(
                _build_chains, "doc_id long, line long, quality long, features binary"
            )
        )
        examples = bounded_sample(chains, ["doc_id", "line"], max_examples).toArrow()
    return _fit_model(examples, penalty, iterations)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Score the full text of each document independently, without a shuffle.

    Returns:
        The input rows with ``line_scores`` (the probability that each line is good), ``score``
        (their mean, weighted by line length in bytes) and ``predicted`` (1 if ``score`` is at least
        ``threshold``, else 0). Existing columns with these names are replaced; all others pass
        through.

    A null or empty text counts as one empty line. Every row is scored, including duplicates and
    rows without a ``doc_id``. Empty input returns no rows.
    """

    @F.arrow_udf("score double, line_scores array<float>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                model.judge(texts[row_slice])
                for row_slice in chunk_slices(texts, _CHUNK_BYTES)
            )

    return (
        with_column_computed_once(
            docs, "score", score_texts(_newline_terminated_text())
        )
        .withColumn("line_scores", F.col("score.line_scores"))
        .withColumn("score", F.col("score.score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def _newline_terminated_text() -> Column:
    return F.concat(text_or_empty(), F.lit("\n")).cast("binary")


def _build_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in chunk_text_batches(batches, _CHUNK_BYTES):
        features, _, doc_offsets = extract_line_features(docs["text"])
        chain_offsets = split_segments(doc_offsets, MAX_CHAIN_LINES)
        doc_indices = segment_indices(doc_offsets, chain_offsets[:-1])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "line": chain_offsets[:-1] - doc_offsets[doc_indices],
                "quality": docs["quality"].take(doc_indices),
                "features": buffers_to_binary(
                    features.astype(np.float32).ravel(), chain_offsets * N_FEATURES
                ),
            }
        )


def _fit_model(examples: pa.Table, penalty: float, iterations: int) -> QualityModel:
    if not len(examples):
        weights = [0.0] * 3 * (N_FEATURES + 1)
        return QualityModel([0.0] * N_FEATURES, [1.0] * N_FEATURES, weights, 0.0)
    data, byte_offsets = binary_to_buffers(examples["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, N_FEATURES).astype(float)
    chain_offsets = byte_offsets // (4 * N_FEATURES)
    labels = np.repeat(examples["quality"].to_numpy(), np.diff(chain_offsets))
    means = features.mean(axis=0)
    scales = np.maximum(features.std(axis=0), 0.05)

    # Inherited labels are constant within a chain, so the CRF would learn that labels never change.
    # Merge every third chain with the next to provide mixed-quality examples.
    merged_offsets = np.delete(chain_offsets, np.arange(1, len(chain_offsets) - 1, 3))
    inputs = add_context_features((features - means) / scales, merged_offsets)
    weights, coupling = fit(inputs, labels, merged_offsets, penalty, iterations)
    return QualityModel(means.tolist(), scales.tolist(), weights.tolist(), coupling)
