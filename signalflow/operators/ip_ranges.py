"""IP address range lookups using only equi-joins.

Spark would run a join on `first <= address <= last` as a nested loop join. Instead, ranges are
grouped into tiers by width, and each tier divides the address space into cells as wide as its
widest range. A range therefore spans at most two cells regardless of its width, and an address
needs one cell lookup per tier.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import zip_longest
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalflow.functions.addresses import with_address_keys
from signalflow.functions.numbers import total
from signalflow.plans.lineage import materialize, materialize_with_metrics
from signalflow.plans.lookups import Lookup, size_in_bytes
from signalflow.plans.projection import split_generated_code
from signalflow.plans.skew import Salting
from signalflow.sources.tables import read_table

# Widths within one tier differ by at most this many hex digits.
TIER_DIGITS = 3

_INTERVAL_COLUMNS = ["_cell", "_from", "_until", "_range"]


@dataclass(frozen=True)
class RangeIndex:
    """A reusable index for IP address range lookups.

    `probes` holds the IPv4 and IPv6 cell prefix lengths for each join.
    """

    pieces: Lookup
    probes: list[tuple[int, int]]

    @classmethod
    def build(cls, ranges: DataFrame) -> Self:
        """Index a table with `range_id` and the inclusive bounds `first_addr` and `last_addr`.

        Ranges may overlap. Those with invalid, reversed or mixed IPv4/IPv6 bounds never match. A
        table written by `store_range_index` is used as is.
        """
        intervals = (
            ranges
            if ranges.columns == _INTERVAL_COLUMNS
            else _resolve_overlaps(_assign_cells(ranges))
        )
        cell = F.col("_cell")
        prefix_lengths = (
            F.collect_set(F.when(cell.startswith(version), F.length(cell)))
            for version in "46"
        )
        size, ipv4_lengths, ipv6_lengths = intervals.agg(
            size_in_bytes(intervals), *prefix_lengths
        ).first()
        return cls(
            Lookup(intervals, size),
            list(zip_longest(sorted(ipv4_lengths), sorted(ipv6_lengths), fillvalue=0)),
        )

    def locate(self, df: DataFrame, key: Column, target: str) -> DataFrame:
        """Add a struct column `target` with the range that contains the address key.

        If several ranges match, the lowest `range_id` is used; if none match, the struct is null.
        No rows are dropped or duplicated.
        """
        return self.locate_all(df, {target: key})

    def locate_all(self, df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
        """Apply `locate` to several addresses per row; `keys` maps target columns to address keys.

        If the index is small enough to broadcast, `df` is read once with no shuffle. Otherwise an
        extra pass counts the addresses, so each is resolved once and hot keys can be salted.
        """
        if self.pieces.fits_broadcast:
            for target, key in keys.items():
                df = self._resolve(df.withColumn("_key", key), target).drop("_key")
            return df
        addresses = df.select(F.explode(F.array(*keys.values())).alias("_key"))
        counts, metrics = materialize_with_metrics(
            addresses.groupBy("_key").count(), rows=total("count")
        )
        salting = Salting.for_counts(counts, ["_key"], metrics["rows"])
        address_lookup = Lookup.stored(self._resolve(counts.select("_key"), "_located"))
        for target, key in keys.items():
            keyed_df = df.withColumn("_key", key)
            lookup = address_lookup.renamed("_key", target)
            df = lookup.join_onto(keyed_df, ["_key"], salting=salting).drop("_key")
        return df

    def _resolve(self, keyed_df: DataFrame, target: str) -> DataFrame:
        key = F.col("_key")
        current = F.col(target)
        candidate = F.col("_range")
        contains_key = (F.col("_from") <= key) & (key < F.col("_until"))
        best_match = F.coalesce(
            F.when(candidate["range_id"] < current["range_id"], candidate),
            current,
            candidate,
        )
        df = keyed_df.withColumn(
            target, F.lit(None).cast(self.pieces.rows.schema[-1].dataType)
        )
        for ipv4_length, ipv6_length in self.probes:
            cell = F.substring(
                key, 1, F.when(key.startswith("4"), ipv4_length).otherwise(ipv6_length)
            )
            df = self.pieces.join_onto(
                df.withColumn("_cell", cell), ["_cell"], where=contains_key
            )
            df = df.select(*keyed_df.columns, best_match.alias(target))
        return split_generated_code(df)


def store_range_index(spark: SparkSession, ip_ranges: str, target: str) -> None:
    """Write a range index to a new directory that any job can use in place of the range table."""
    RangeIndex.build(read_table(spark, ip_ranges)).pieces.rows.write.parquet(target)


def _assign_cells(ranges: DataFrame) -> DataFrame:
    """Explode each valid range into the one or two cells it spans in its tier."""
    first, last = F.col("first"), F.col("last")
    keyed_df = with_address_keys(ranges, first="first_addr", last="last_addr")
    valid_df = keyed_df.filter((first <= last) & (F.length(first) == F.length(last)))
    prefix_length = F.greatest(F.length(first) - _tier_digits(first, last), F.lit(1))
    first_cell = F.left(first, F.col("length"))
    last_cell = F.left(last, F.col("length"))
    cells = F.when(first_cell == last_cell, F.array(first_cell)).otherwise(
        F.array(first_cell, last_cell)
    )
    attribute_cols = ranges.drop("range_id", "first_addr", "last_addr").columns
    return valid_df.withColumn("length", prefix_length).select(
        F.explode(cells).alias("_cell"),
        first.alias("_from"),
        # A suffixed key sorts between that key and the next, giving an exclusive upper bound.
        F.concat(last, F.lit("+")).alias("_until"),
        F.struct("range_id", *attribute_cols).alias("_range"),
    )


def _resolve_overlaps(ranges: DataFrame) -> DataFrame:
    """Split overlapping ranges into disjoint intervals, each assigned to the lowest `range_id`.

    Non-overlapping ranges are left unchanged.
    """
    cell_window = Window.partitionBy("_cell").orderBy("_from", "_until")
    max_previous_end = F.max("_until").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (max_previous_end > F.col("_from")) | (
        F.lead("_from").over(cell_window) < F.col("_until")
    )
    flagged_df, metrics = materialize_with_metrics(
        ranges.groupBy("_cell", "_from", "_until")
        .agg(F.min("_range").alias("_range"))
        .withColumn("overlaps", has_overlap.eqNullSafe(True)),
        any=F.bool_or("overlaps"),
    )
    disjoint_df = flagged_df.filter(~F.col("overlaps")).select(*_INTERVAL_COLUMNS)
    return (
        disjoint_df.union(
            materialize(_split_overlapping_ranges(flagged_df.filter("overlaps")))
        )
        if metrics["any"]
        else disjoint_df
    )


def _split_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Split overlapping ranges at their endpoints, using O(n log n) intermediate rows.

    As in a segment tree, a cell's intervals are numbered, each range decomposes into a few aligned
    blocks of 1, 2, 4, ... intervals, and each interval belongs to one block of each size.
    """
    cell_window = Window.partitionBy("_cell").orderBy("_from")
    endpoints = ranges.select(
        "_cell", F.explode(F.array("_from", "_until")).alias("_from")
    ).distinct()
    window_cols = {
        "place": F.row_number().over(cell_window),
        "_until": F.lead("_from").over(cell_window),
    }
    intervals, metrics = materialize_with_metrics(
        endpoints.withColumns(window_cols), most=F.max("place")
    )
    for endpoint_col, position_col in (("_from", "first"), ("_until", "stop")):
        positions = intervals.select("_cell", "_from", "place").toDF(
            "_cell", endpoint_col, position_col
        )
        ranges = ranges.join(positions, ["_cell", endpoint_col])

    block_sizes = F.explode(
        F.lit([2**level for level in range(metrics["most"].bit_length())])
    )
    low = F.ceil(F.col("first") / F.col("size"))
    high = F.floor(F.col("stop") / F.col("size"))
    boundary_blocks = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    )
    blocks = (
        ranges.withColumn("size", block_sizes)
        .filter(low < high)
        .withColumn("block", F.explode(boundary_blocks))
        .groupBy("_cell", "size", "block")
        .agg(F.min("_range").alias("_range"))
    )
    return (
        intervals.withColumn("size", block_sizes)
        .withColumn("block", F.floor(F.col("place") / F.col("size")))
        .join(blocks, ["_cell", "size", "block"])
        .groupBy("_cell", "_from", "_until")
        .agg(F.min("_range").alias("_range"))
    )


def _tier_digits(first: Column, last: Column) -> Column:
    """Count the hex digits in `last - first`, rounded up to a multiple of `TIER_DIGITS`."""

    def parse_uint64(key: Column, start: int) -> Column:
        digits = F.lpad(F.substring(key, 2, 32), 32, "0")
        return F.conv(F.substring(digits, start, 16), 16, 10).cast("decimal(20,0)")

    def count_hex_digits(number: Column) -> Column:
        return F.length(F.conv(number.cast("string"), 10, 16))

    high, low = (
        parse_uint64(last, start) - parse_uint64(first, start) for start in (1, 17)
    )
    high -= (low < 0).cast("int")
    # conv reads a negative number modulo 2**64, which gives the low 64 bits after the borrow.
    n_digits = F.when(high > 0, count_hex_digits(high) + 16).otherwise(
        count_hex_digits(low)
    )
    return F.ceil(n_digits / TIER_DIGITS).cast("int") * TIER_DIGITS
