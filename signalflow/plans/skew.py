"""Mitigate join skew by salting hot keys across tasks, without dropping rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.functions.sketches import frequent_values

SALT = "_salt"

# Minimum fraction of rows for a key to count as hot, which bounds the number of hot keys.
MIN_HOT_SHARE = 0.0005


@dataclass(frozen=True)
class Salting:
    """Salts a join key so that each hot key is joined in many tasks instead of one.

    Keys are identified by hash. A collision is harmless: it only salts a key unnecessarily.
    """

    keys: Sequence[str]
    hot: Sequence[int]
    partitions: int

    @classmethod
    def for_counts(
        cls, counts: DataFrame, keys: Sequence[str], total_rows: int
    ) -> Self:
        """Like `for_rows`, but use a precomputed `count` per key and their sum to avoid a scan."""
        partitions = _shuffle_partitions(counts)
        hot_df = counts.filter(
            F.col("count") > _hot_key_threshold(partitions) * total_rows
        )
        return cls(
            keys,
            [key for (key,) in hot_df.select(F.xxhash64(*keys)).collect()],
            partitions,
        )

    @classmethod
    def for_rows(
        cls, facts: DataFrame, keys: Sequence[str], partitions: int | None = None
    ) -> Self:
        """Detect keys that would fill half a shuffle partition, in one pass with bounded memory."""
        partitions = partitions or _shuffle_partitions(facts)
        threshold = _hot_key_threshold(partitions)
        heavy_hitters = frequent_values(
            F.xxhash64(*keys), threshold, max_error=threshold / 10
        )
        counts, total_rows = facts.agg(heavy_hitters, F.count("*")).first()
        return cls(
            keys,
            [key for key, count in counts if count > threshold * total_rows],
            partitions,
        )

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, SALT]

    def spread(self, facts: DataFrame) -> DataFrame:
        """Assign a salt to each row of a hot key.

        The salt is derived from the input partition id, so it is stable across task retries and
        also distributes exact duplicate rows.
        """
        salt = F.when(
            self._is_hot(), F.spark_partition_id() % self.partitions
        ).otherwise(0)
        return facts.withColumn(SALT, salt)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows of hot keys once per salt value."""
        max_salt = F.when(self._is_hot(), self.partitions - 1).otherwise(0)
        return lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def _is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(list(self.hot))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hot_key_threshold(partitions: int) -> float:
    return max(0.5 / partitions, MIN_HOT_SHARE)
