"""Size-aware lookup joins: broadcast if the table fits, otherwise use a salted shuffle join."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from signalflow.functions.numbers import total
from signalflow.plans.lineage import materialize_with_metrics
from signalflow.plans.skew import SALT, Salting

BROADCAST_LIMIT_CONF = "spark.signalflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with its uncompressed size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def measured(cls, df: DataFrame) -> Self:
        """Measure `df` without materializing it. Use when it is cheap to recompute."""
        return cls(df, df.agg(size_in_bytes(df)).first()[0])

    @classmethod
    def stored(cls, df: DataFrame) -> Self:
        """Materialize and measure `df` in one pass. Use when it is expensive to recompute."""
        materialized, metrics = materialize_with_metrics(df, size=size_in_bytes(df))
        return cls(materialized, metrics["size"])

    @property
    def fits_broadcast(self) -> bool:
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size <= int(limit)

    def renamed(self, *columns: str) -> Self:
        """Return a copy of this lookup with all columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))

    def join_onto(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        where: Column | None = None,
        salting: Salting | None = None,
    ) -> DataFrame:
        """Join on keys with matching names and types, plus the optional `where` condition.

        A small lookup is broadcast to avoid shuffling `facts`. Otherwise hot keys in `facts` are
        salted to avoid skew; detecting them takes an extra pass unless `salting` is provided.
        Supports inner and all left join types.
        """
        if self.fits_broadcast:
            return _join(facts, F.broadcast(self.rows), keys, how, where)
        if facts.select(*keys).dtypes != self.rows.select(*keys).dtypes:
            raise TypeError(
                f"the join keys {list(keys)} differ in type between the two sides"
            )
        salting = salting or Salting.for_rows(facts, keys)
        replicated = salting.replicate(self.rows).hint("merge")
        return _join(
            salting.spread(facts), replicated, salting.join_keys, how, where
        ).drop(SALT)


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df` in bytes."""
    return total(_estimate_bytes(F.struct(*df.columns), df.schema))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            return sum(
                (_estimate_bytes(value[f.name], f.dataType) for f in data_type),
                F.lit(8),
            )
        case StringType() | BinaryType():
            return F.coalesce(F.octet_length(value), F.lit(0)) + 8
        case ArrayType() | MapType():
            return _estimate_bytes(F.to_json(value), StringType())
    return F.lit(8)


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return facts.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
