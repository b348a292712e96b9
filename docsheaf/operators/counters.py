"""Detect intermediate integer counter overflows that summing the writes would otherwise hide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsheaf.documents import KEY_COLUMNS
from docsheaf.functions.columns import any_of

WIDE_INTEGER = "decimal(20,0)"

_SMALLEST, _LARGEST = -(2**63), 2**63 - 1


def check_counter_overflow(
    initial_counters: DataFrame,
    writes: DataFrame,
    params: Sequence[str],
    raw_writes: DataFrame,
) -> None:
    """Raise an error if applying the writes in ``_seq`` order overflows a 64-bit counter.

    An upper bound computed in a single scan usually rules out overflow. Otherwise, running totals
    are computed only for documents whose increments or decrements alone could overflow.

    Args:
        initial_counters: One row per document, where ``_starts`` holds the initial counter value
            for each of the ``params``.
        raw_writes: The writes, or a superset of them if that is cheaper to read.
    """
    if not params:
        return
    start_values = [F.col("_starts")[i].cast(WIDE_INTEGER) for i in range(len(params))]
    deltas = [
        F.coalesce(F.col("_params")[name], F.lit(0)).cast(WIDE_INTEGER)
        for name in params
    ]
    max_abs_start = initial_counters.agg(F.max(sum(map(F.abs, start_values))))
    total_abs_delta = raw_writes.agg(F.sum(sum(map(F.abs, deltas))))
    if (
        sum(
            int(bound or 0)
            for (bound,) in max_abs_start.union(total_abs_delta).collect()
        )
        <= _LARGEST
    ):
        return

    running_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("_seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for name, start, delta in zip(params, start_values, deltas):
        delta_totals = writes.groupBy(*KEY_COLUMNS).agg(
            F.sum(F.greatest(delta, F.lit(0))).alias("gains"),
            F.sum(F.least(delta, F.lit(0))).alias("losses"),
        )
        may_overflow = any_of(
            _is_out_of_range(start + F.col(total)) for total in ("gains", "losses")
        )
        candidates = (
            initial_counters.join(delta_totals, KEY_COLUMNS)
            .filter(may_overflow)
            .select(*KEY_COLUMNS, "_starts")
        )
        running_totals = (
            writes.join(candidates, KEY_COLUMNS)
            .select(start + F.sum(delta).over(running_window))
            .toDF("value")
        )
        overflow_error = F.raise_error(f"adding the parameter {name!r} overflows")
        running_totals.filter(_is_out_of_range(F.col("value"))).select(
            overflow_error
        ).collect()


def _is_out_of_range(value: Column) -> Column:
    return ~value.between(_SMALLEST, _LARGEST)
