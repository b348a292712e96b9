"""Shared DataFrame helpers for deduplication, sampling, materialization and skew-aware joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from docsheaf.errors import SettingsError
from docsheaf.functions.columns import column
from docsheaf.runtime import new_work_folder, get_checkpoint_dir, shuffle_partitions
from docsheaf.sources.locations import Location

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SALTS_PER_TASK = 4
_PROBES_PER_SALT = 32


def check_at_least(least: int, **settings: int) -> None:
    """Raise ``SettingsError`` if any setting is below the minimum ``least``."""
    for name, value in settings.items():
        if value < least:
            raise SettingsError(f"{name} must be at least {least}, not {value}")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def texts_as_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 bytes of ``text``, treating null text as empty."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_col`` for each key.

    The remaining columns break ties, so the result is deterministic. Only the key columns are
    shuffled unless there are duplicates.
    """
    df = df.dropna(subset=list(keys))
    if df.groupBy(*keys).count().filter("count > 1").isEmpty():
        return df
    row = F.struct(*map(column, df.columns))
    max_row = F.max_by(row, F.struct(order_col, F.to_json(row)))
    return df.groupBy(*keys).agg(max_row.alias("row")).select("row.*")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, dropping null ids and keeping the row with the greatest text."""
    return deduplicate_by_key(docs, ["doc_id"], "text")


def join_document_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join ``attributes`` on ``doc_id``, replacing existing columns of the same name.

    ``attributes`` must have at most one small row per ``doc_id``. A shuffle hash join avoids
    sorting the document texts.
    """
    attribute_cols = [name for name in attributes.columns if name != "doc_id"]
    return docs.drop(*attribute_cols).join(
        attributes.hint("shuffle_hash"), "doc_id", "left"
    )


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, selected and ordered by a hash of their unique keys."""
    key_hash = F.xxhash64(F.lit("sample"), *keys)
    # Prefilter so that each partition does not contribute a full sample to the final limit.
    candidates = df.filter(F.pmod(key_hash, F.lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates.orderBy(key_hash, *keys).limit(max_rows)


def stored(df: DataFrame, out_dir: object | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    ``out_dir`` defaults to a new subdirectory of the shared work directory. The write's shuffle
    files are never reused, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = str(out_dir or new_work_folder(spark))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables are deleted when the context exits."""
    with Location(spark, get_checkpoint_dir(spark)).scratch_folder() as temp_dir:
        yield lambda df: stored(df, temp_dir / uuid.uuid4().hex)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with one row per key.

    The lookup table is broadcast if its size, estimated from its row count, fits the session's
    broadcast threshold. Otherwise each side is shuffled once: rows with a hot key are salted by
    hashing the ``spread`` column, and the matching lookup row is replicated for each salt. Both
    inputs are read more than once, so they should be materialized.
    """
    keys = list(keys)
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    hot_keys = _find_hot_keys(df.select(*keys))
    if hot_keys is None:
        return df.join(lookup_df, keys, how)
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(hot_keys), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, F.pmod(F.xxhash64(spread), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(keys_df: DataFrame) -> DataFrame | None:
    """Return the hot keys and their salt counts (``_salts``), or None if there are none.

    Key frequencies are estimated from a sample, which affects partitioning but never the join
    result. The output has at most about ``_SALTS_PER_TASK`` rows per shuffle partition, regardless
    of input size.
    """
    spark = keys_df.sparkSession
    sample_size = shuffle_partitions(spark) * _SALTS_PER_TASK * _PROBES_PER_SALT
    sample = keys_df.sample(sample_size / max(keys_df.count(), sample_size), seed=0)
    n_salts = F.ceil(F.count("*") / _PROBES_PER_SALT).alias("_salts")
    hot_keys = sample.groupBy(*keys_df.columns).agg(n_salts).filter("_salts > 1")
    # Collect once so that both sides of the join see the same salts even if tasks are retried.
    collected = hot_keys.toArrow()
    return spark.createDataFrame(collected, hot_keys.schema) if len(collected) else None


def _fits_broadcast(df: DataFrame) -> bool:
    if not all(isinstance(field.dataType, IntegralType) for field in df.schema):
        return False
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df.count() * 8 * len(df.columns) <= threshold
