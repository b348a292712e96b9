"""Estimate collection statistics cheaply by parsing only a sample of the documents.

The whole table is sampled by hashing a unique column, so the sample is deterministic across runs
and retries. The sample size depends only on the margin of error (by Hoeffding's inequality) and
does not grow with the table. Small collections are read in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsheaf.functions.geo import POINT_FORMATS, point_format
from docsheaf.functions.json_trees import document_fields
from docsheaf.functions.json_values import parse_objects
from docsheaf.operators.relations import broadcast_if_small
from docsheaf.runtime import checkpoint_rows

MISS_PROBABILITY = 1e-6

_OVERSAMPLING_FACTOR = 1.2
_SAMPLING_RANGE = 2**52


def estimate_field_shares(
    documents: DataFrame, sample_key: str, margin: float = 0.02
) -> DataFrame:
    """Estimate the ``share`` of JSON objects containing each ``path``. Rare paths may be missed."""

    def add_path_labels(sample: DataFrame) -> DataFrame:
        paths = document_fields(F.col("_source"))["path"]
        return sample.withColumn("labels", F.array_distinct(paths))

    counts = _sampled_counts(documents, F.lit(""), sample_key, add_path_labels, margin)
    n_docs = counts.agg(F.max("count")).first()[0]
    return counts.filter(F.col("label").isNotNull()).select(
        F.col("label").alias("path"),
        (F.col("count") / F.lit(n_docs or 1)).alias("share"),
    )


def estimate_point_formats(
    documents: DataFrame, path: str, sample_key: str, margin: float = 0.05
) -> DataFrame:
    """Estimate the ``share`` of each ``format`` per ``_index`` with geo points at ``path``."""

    def add_format_labels(sample: DataFrame) -> DataFrame:
        parsed, document = parse_objects(sample)
        formats = F.array_compact(F.array(point_format(document.at(path))))
        return parsed.withColumn(
            "labels", F.nullif(formats, F.array().cast("array<string>"))
        )

    counts = _sampled_counts(
        documents, F.col("_index"), sample_key, add_format_labels, margin
    )
    shares = [
        F.sum(F.when(F.col("label") == name, F.col("count")).otherwise(0))
        / F.max("count")
        for name in POINT_FORMATS
    ]
    return (
        counts.groupBy(F.col("group").alias("_index"))
        .agg(
            F.map_from_arrays(F.lit(list(POINT_FORMATS)), F.array(*shares)).alias(
                "shares"
            )
        )
        .select("_index", F.explode("shares").alias("format", "share"))
    )


def sample_size(margin: float) -> int:
    """Return the sample size needed to estimate a proportion within the margin of error."""
    return math.ceil(math.log(2 / MISS_PROBABILITY) / (2 * margin**2))


def _sampled_counts(
    documents: DataFrame,
    group_key: Column,
    sample_key: str,
    add_labels: Callable[[DataFrame], DataFrame],
    margin: float,
) -> DataFrame:
    """Count sampled documents per ``group`` and ``label``; the null label holds the group total.

    ``add_labels`` adds a ``labels`` array to each document, or null to exclude it. Groups with too
    few eligible documents in the sample are resampled at a higher rate.
    """
    min_size = sample_size(margin)
    target_size = _OVERSAMPLING_FACTOR * min_size
    documents = documents.withColumn("group", group_key)
    rate = F.col("rate")
    rates = checkpoint_rows(
        documents.groupBy("group").agg((target_size / F.count("*")).alias("rate"))
    )
    while True:
        with_rates = documents.join(broadcast_if_small(rates), "group")
        sample = with_rates.filter(
            F.pmod(F.xxhash64(sample_key), F.lit(_SAMPLING_RANGE))
            < rate * _SAMPLING_RANGE
        )
        label = F.explode(F.concat(F.array(F.lit(None)), "labels")).alias("label")
        labels = add_labels(sample).select("group", label)
        counts = checkpoint_rows(labels.groupBy("group", "label").count())
        sample_stats = rates.join(
            counts.filter(F.isnull("label")), "group", "left"
        ).fillna(1, ["count"])
        is_undersampled = (rate < 1) & (F.col("count") < min_size)
        if sample_stats.filter(is_undersampled).isEmpty():
            return counts
        adjusted_rate = F.when(
            is_undersampled, rate * target_size / F.col("count")
        ).otherwise(rate)
        rates = checkpoint_rows(
            sample_stats.select("group", adjusted_rate.alias("rate"))
        )
