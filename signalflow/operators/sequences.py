"""Operators for ordered per-key logs, where a hot key may have too many rows for one task."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalflow.functions.numbers import total
from signalflow.plans.lineage import materialize
from signalflow.plans.lookups import Lookup

MAX_SEGMENT_ROWS = 250_000


class SegmentedLogs(NamedTuple):
    """Rows of regular keys (`short`) and hot keys (`long`, with a `segment` id < `segments`)."""

    short: DataFrame
    long: DataFrame | None
    segments: int


def segment_logs(
    df: DataFrame, key: str, order: Sequence[str], max_rows: int
) -> SegmentedLogs:
    """Range-partition logs longer than `max_rows` into consecutive segments of about that size."""
    hot_counts = df.groupBy(key).count().filter(F.col("count") > max_rows)
    num_segments = math.ceil(hot_counts.agg(total("count")).first()[0] / max_rows)
    if not num_segments:
        return SegmentedLogs(df, None, 0)
    hot_keys = Lookup.stored(hot_counts.select(key))
    partitioned = hot_keys.join_onto(df, [key], "left_semi").repartitionByRange(
        num_segments, key, *order
    )
    # Range boundaries are sampled, so materialize to keep the segment assignment stable.
    hot_df = materialize(partitioned.withColumn("segment", F.spark_partition_id()))
    return SegmentedLogs(
        hot_keys.join_onto(df, [key], "left_anti"), hot_df, num_segments
    )


def running_totals(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    max_rows: int = MAX_SEGMENT_ROWS,
    **amounts: Column,
) -> DataFrame:
    """Add a per-key cumulative sum of each non-null amount, including the current row.

    Hot keys are summed per segment, then offset by the totals of the preceding segments.
    """
    logs = segment_logs(df, key, order, max_rows)
    return _running_aggregate(
        logs, key, order, F.sum, lambda a, b: a + F.zeroifnull(b), amounts
    )


def running_maxima(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    max_rows: int = MAX_SEGMENT_ROWS,
    **values: Column,
) -> DataFrame:
    """Like `running_totals`, but compute the running maximum, ignoring nulls."""
    return _running_aggregate(
        segment_logs(df, key, order, max_rows), key, order, F.max, F.greatest, values
    )


def _running_aggregate(
    logs: SegmentedLogs,
    key: str,
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
    merge_fn: Callable[[Column, Column], Column],
    values: dict[str, Column],
) -> DataFrame:
    def accumulate(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns(
            {name: agg_fn(x).over(window) for name, x in values.items()}
        )

    regular_df = accumulate(logs.short, key)
    if logs.long is None:
        return regular_df
    preceding = (
        Window.partitionBy(key)
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = F.struct(
        *(agg_fn(agg_fn(x)).over(preceding).alias(name) for name, x in values.items())
    )
    prefixes = Lookup.stored(
        logs.long.groupBy(key, "segment").agg(prefix.alias("_before"))
    )
    hot_df = prefixes.join_onto(
        accumulate(logs.long, key, "segment"), [key, "segment"]
    ).withColumns(
        {name: merge_fn(F.col(name), F.col(f"_before.{name}")) for name in values}
    )
    return regular_df.unionByName(hot_df.drop("segment", "_before"))
