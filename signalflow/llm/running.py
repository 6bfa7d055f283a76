"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalflow.plans.lineage import materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    **value_cols: Column
) -> DataFrame:
    """Add a column for each of `value_cols` with its sum over the preceding rows in the group.

    Equivalent to a window sum, but no single task has to process an entire group. Rows are
    range-partitioned evenly, each partition is summed independently, and only the partition totals
    are combined. `group_cols` must not contain nulls. `df` is scanned twice, once to determine the
    range boundaries.
    """
    ranged_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = materialize(ranged_df)
    keys = ["_range", *group_cols]
    preceding_ranges = (
        Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(*_PRECEDING_ROWS)
    )
    preceding_rows = (
        Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(*_PRECEDING_ROWS)
    )
    offsets_df = (
        ranged_df.groupBy(*keys)
        .agg(*(F.sum(value).alias(name) for name, value in value_cols.items()))
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(preceding_ranges))
                for name in value_cols
            }
        )
    )
    prefix_sums = {
        name: F.col(name) + F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in value_cols.items()
    }
    return (
        ranged_df.join(offsets_df, keys)
        .withColumns(prefix_sums)
        .select(*df.columns, *value_cols)
    )
