"""Global and per-group top-N, range slices of wide partitions, and keyset pagination."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

Order = Sequence[Column | str]


def top_n(
    df: DataFrame, n: int, order: Order, rank_col: str | None = None
) -> DataFrame:
    """Return the top `n` rows, with an optional 1-based `rank_col`. Each task emits at most `n`."""
    top_df = df.orderBy(*order).limit(n)
    return (
        top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        if rank_col
        else top_df
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, order: Order, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `rank_col`.

    Each task applies a partial top-N before the shuffle, so a skewed group is never sent to one
    task in full. Spark plans this itself for small `n`; for large `n` it is done explicitly here.
    """
    if not group_cols:
        return top_n(df, n, order, rank_col)

    def rank_and_limit(rows: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return rows.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= n
        )

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_CONF)):
        with_partition_id = df.withColumn("_task", F.spark_partition_id())
        df = rank_and_limit(with_partition_id, *group_cols, "_task").drop(
            "_task", rank_col
        )
    return rank_and_limit(df, *group_cols)


def slice_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ranges: Sequence[tuple[Any, Any]],
    n: int,
    reverse: bool = False,
) -> DataFrame:
    """Return the first `n` distinct rows per key whose leading `order` column is in any range.

    Ranges are inclusive and may overlap. Rows are numbered in `row_no`.
    """
    in_range = reduce(or_, (F.col(order[0]).between(low, high) for low, high in ranges))
    direction = F.desc if reverse else F.asc
    rows = df.filter(in_range).distinct()
    return top_n_per_group(rows, keys, n, [direction(name) for name in order], "row_no")


class SortKey(NamedTuple):
    """A sort column for keyset pagination. Nulls sort last in both directions."""

    name: str
    descending: bool = False

    def order(self) -> Column:
        return (F.desc_nulls_last if self.descending else F.asc_nulls_last)(self.name)

    def comes_after(self, value: Any) -> Column:
        if value is None:
            return F.lit(False)
        column = F.col(self.name)
        return column.isNull() | (column < value if self.descending else column > value)


def ordered_page(
    df: DataFrame, order: Sequence[SortKey], n: int, cursor: Sequence[Any] | None = None
) -> DataFrame:
    """Return the `n` rows strictly after `cursor`, or the first page if it is None.

    Rows are numbered in `row_no`. The cursor has one value per sort key, and the combination of
    keys must be unique. It is applied as a scan filter, so later pages cost no more than the first.
    """
    if cursor is not None:
        predicate = F.lit(False)
        for key, value in reversed(list(zip(order, cursor, strict=True))):
            predicate = key.comes_after(value) | (
                F.col(key.name).eqNullSafe(value) & predicate
            )
        df = df.filter(predicate)
    return top_n(df, n, [key.order() for key in order], "row_no")
