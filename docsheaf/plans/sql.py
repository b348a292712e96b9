"""Expose collections as SQL tables."""

from __future__ import annotations

import uuid
from dataclasses import replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from docsheaf.documents import RESERVED_COLUMNS
from docsheaf.functions.columns import quote_identifier
from docsheaf.functions.encoding import Encoding
from docsheaf.operators.hits import as_json
from docsheaf.plans.loading import ReadOptions, load
from docsheaf.plans.saving import save
from docsheaf.plans.write_options import WriteOptions
from docsheaf.runtime import get_checkpoint_dir
from docsheaf.sources.locations import Location
from docsheaf.sources.store import Store


class _InsertStatement(NamedTuple):
    """An INSERT statement split into its target table name and the SQL before and after it."""

    name: str
    overwrites: bool
    before: str
    after: str


class _Table(NamedTuple):
    store: Store
    resource: str
    read: ReadOptions
    write: WriteOptions

    def insert(self, df: DataFrame, mode: str) -> None:
        """Save rows in the resource's existing format: typed columns or JSON."""
        options = self.write
        if "_source" in self.store.read(self.resource).columns:
            df = (
                df if "_source" in df.columns else as_json(df, encoding=Encoding("iso"))
            )
            options = replace(options, json="_source")
        save(self.store, df, self.resource, options, mode=mode)


class SqlTables:
    """Temporary SQL tables backed by collections, dropped when the ``with`` block exits.

    Any query can read them. To write to them, run ``INSERT INTO`` or ``INSERT OVERWRITE``
    through :meth:`sql`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._names: set[str] = set()
        self._writable: dict[str, _Table] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for name in self._names:
            self._spark.catalog.dropTempView(name)

    def expose(self, name: str, df: DataFrame) -> None:
        """Register a DataFrame as a read-only table."""
        # Add a no-op filter: if a view is a plain file scan, Spark allows inserts into its files.
        self._register(name, df.filter("true"))
        self._writable.pop(name.lower(), None)

    def attach(
        self,
        name: str,
        store: Store,
        resource: str,
        read: ReadOptions = ReadOptions(),
        write: WriteOptions = WriteOptions(),
    ) -> None:
        """Register a stored resource's body fields as a table. Inserts use the write options."""
        self.expose(name, load(store, resource, read).drop(*RESERVED_COLUMNS))
        self._writable[name.lower()] = _Table(store, resource, read, write)

    def sql(self, statement: str) -> DataFrame:
        """Execute a SQL statement.

        Spark resolves an insert against an empty table with the same schema, and the resulting
        rows go through the regular save path. A failed insert therefore changes nothing, and an
        insert may select from the table it overwrites.
        """
        insert = self._insert_in(statement)
        table = insert and self._writable.get(insert.name.lower())
        if not table:
            return self._spark.sql(statement)
        temp_view = f"draft_{uuid.uuid4().hex}"
        with Location(
            self._spark, get_checkpoint_dir(self._spark)
        ).scratch_folder() as folder:
            schema = self._spark.table(quote_identifier(insert.name)).schema
            self._register(
                temp_view, self._spark.read.schema(schema).parquet(str(folder))
            )
            df = self._inserted_rows(f"{insert.before} {temp_view} {insert.after}")
        table.insert(df, "overwrite" if insert.overwrites else "append")
        self.attach(insert.name, *table)
        return self._spark.range(0).select()

    def _register(self, name: str, df: DataFrame) -> None:
        df.createOrReplaceTempView(quote_identifier(name))
        self._names.add(name)

    def _insert_in(self, statement: str) -> _InsertStatement | None:
        """Parse an INSERT into an unqualified table with Spark's parser; otherwise return None."""
        plan = (
            self._spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        )
        while plan.nodeName() == "UnresolvedWith":
            plan = plan.child()
        if plan.nodeName() != "InsertIntoStatement":
            return None
        target = plan.table()
        if (
            target.nodeName() != "UnresolvedRelation"
            or target.multipartIdentifier().size() != 1
        ):
            return None
        start = target.origin().startIndex().get()
        stop = target.origin().stopIndex().get()
        name = target.multipartIdentifier().head()
        return _InsertStatement(
            name, plan.overwrite(), statement[:start], statement[stop + 1 :]
        )

    def _inserted_rows(self, statement: str) -> DataFrame:
        """Return an insert's rows, aligned and cast to the target schema, without executing it."""
        session = self._spark._jsparkSession
        jvm = self._spark._jvm
        spark_sql = jvm.org.apache.spark.sql
        state = session.sessionState()
        tracker = spark_sql.catalyst.QueryPlanningTracker(jvm.scala.Option.empty())
        insert = state.analyzer().executeAndCheck(
            state.sqlParser().parsePlan(statement), tracker
        )
        return DataFrame(
            spark_sql.classic.Dataset.ofRows(session, insert.query()), self._spark
        )
