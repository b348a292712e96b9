"""Readers and writers for line-delimited text and JSON Lines files."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docsheaf.functions.encoding import LOSSLESS_JSON

_BITS_PER_FILE = 38


def read_lines(spark: SparkSession, path: object, numbered: bool = False) -> DataFrame:
    """Read UTF-8 text files into a ``line`` column, one row per line.

    Args:
        numbered: Add ``line_no``, which increases monotonically, with gaps, across files in name
            order. It gives later lines precedence in a keyed write, and costs one shuffle by
            file split.
    """
    lines_df = spark.read.text(str(path)).withColumnRenamed("value", "line")
    if not numbered:
        return lines_df
    paths = sorted(lines_df.inputFiles())
    offsets = [file_index << _BITS_PER_FILE for file_index in range(len(paths))]
    files = pa.table(
        {"file": pa.array(paths, pa.string()), "start": pa.array(offsets, pa.int64())}
    )
    positions_df = lines_df.withColumns(
        {
            "file": F.input_file_name(),
            "split": F.input_file_block_start(),
            "arrival": F.monotonically_increasing_id(),
        }
    )
    # A split has no more lines than bytes, so its line numbers cannot overlap the next split's.
    split_row_num = F.row_number().over(
        Window.partitionBy("file", "split").orderBy("arrival")
    )
    return (
        positions_df.withColumn("within_file", F.col("split") + split_row_num)
        .join(spark.createDataFrame(files), "file", "left")
        .select((F.col("start") + F.col("within_file")).alias("line_no"), "line")
    )


def write_json_lines(df: DataFrame, path: object) -> None:
    """Write a DataFrame to a new directory as JSON Lines, preserving nulls and microseconds."""
    df.write.options(**LOSSLESS_JSON).json(str(path))


def read_json_lines(
    spark: SparkSession, path: object, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_json_lines`. A malformed line fails the job."""
    return spark.read.options(**LOSSLESS_JSON).schema(schema).json(str(path))
