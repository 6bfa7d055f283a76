"""Deduplication of a change log to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the latest row for each key by `order_cols`, with nulls sorting lowest.

    `measures` are additional aggregates over all rows of the key. Partial aggregation before the
    shuffle reduces a hot key to one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_newest")
    measure_exprs = [measure.alias(name) for name, measure in measures.items()]
    aggregated_df = df.groupBy(*keys).agg(latest_row, *measure_exprs)
    return aggregated_df.select(*keys, "_newest.*", *measures).select(
        *df.columns, *measures
    )
