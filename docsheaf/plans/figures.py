"""Write metrics, collected with Spark observations during a save so no extra scan is needed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from docsheaf.documents import body_fields, empty_documents
from docsheaf.functions.columns import column
from docsheaf.functions.encoding import LOSSLESS_JSON
from docsheaf.operators.relations import union_all


class WriteMetrics(NamedTuple):
    """Row counts and JSON sizes in bytes. The rejected counts include conflicts."""

    docs_sent: int = 0
    docs_accepted: int = 0
    docs_rejected: int = 0
    n_conflicts: int = 0
    bytes_sent: int = 0
    bytes_accepted: int = 0
    bytes_rejected: int = 0


class WriteObserver:
    """Collects metrics on the input writes and rejected output rows of a single Spark action.

    Attributes:
        writes: The observed writes, counted by the action that reads them.
    """

    def __init__(self, writes: DataFrame):
        self._sent = Observation()
        self._rejected = Observation()
        if "_source" in writes.columns:
            text = F.col("_source")
            self._rejected_text = F.get_json_object("_record", "$._source")
        else:
            body = F.struct(*(column(field.name) for field in body_fields(writes)))
            text = F.to_json(body, LOSSLESS_JSON)
            self._rejected_text = F.col("_record")
        self.writes = writes.observe(
            self._sent, F.count("*").alias("docs"), _bytes(text)
        )

    def watch(self, output_df: DataFrame) -> DataFrame:
        """Attach the rejection metrics to the action's output of documents and rejected rows."""
        # An observation only reports in its own session, and micro-batches run in a separate one.
        output_df = union_all([empty_documents(self.writes.sparkSession), output_df])
        conflict_count = F.count_if(F.col("_reason") == "conflict").alias("conflicts")
        rejected_count = F.count("_reason").alias("docs")
        return output_df.observe(
            self._rejected, rejected_count, conflict_count, _bytes(self._rejected_text)
        )

    def figures(self) -> WriteMetrics:
        """Return the observed metrics. The action must have completed."""
        sent = self._sent.get
        rejected = self._rejected.get
        return WriteMetrics(
            docs_sent=sent["docs"],
            docs_accepted=sent["docs"] - rejected["docs"],
            docs_rejected=rejected["docs"],
            n_conflicts=rejected["conflicts"],
            bytes_sent=sent["bytes"],
            bytes_accepted=sent["bytes"] - rejected["bytes"],
            bytes_rejected=rejected["bytes"],
        )


def _bytes(text: Column) -> Column:
    return F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes")
