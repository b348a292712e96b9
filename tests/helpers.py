"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


def create_df(spark, schema, *rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    spark_schema = DataType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)


def create_json_documents(spark, *sources):
    """Create a DataFrame of documents in one resource, using row position as ``n`` and ``_id``."""
    schema = "_index string, _type string, _id string, n int, _source string"
    return create_df(
        spark,
        schema,
        *(("i", "t", str(n), n, source) for n, source in enumerate(sources)),
    )


def records(df):
    """Collect a DataFrame's rows as dictionaries of native Python values."""
    return df.toArrow().to_pylist()


def tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted by the first column."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def values(df, column, order_by="n"):
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [value for _, value in tuples(df, order_by, column)]


def read_table_rows(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries, sorted by its first column."""
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that two lists of dict or tuple rows match, ignoring order but counting duplicates."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    unexpected = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {str(unexpected[:2])[:700]}\n"
        f"{len(missing)} missing rows, such as {str(missing[:2])[:700]}"
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    return row[0] is not None, row[0], repr(row)


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((key, _to_hashable(item)) for key, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
