"""Wide-column tables: rows with a composite key and static columns shared within a partition."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.plans.lineage import materialize
from signalflow.plans.lookups import Lookup


@dataclass(frozen=True)
class WideLayout:
    """Column names of a wide table, grouped by role. The columns may have any data type."""

    partition_key: Sequence[str]
    clustering: Sequence[str]
    cells: Sequence[str] = ()
    statics: Sequence[str] = ()

    def merge(self, changes: DataFrame) -> DataFrame:
        """Build the current table from a change log that may be unordered or contain duplicates.

        Each change has the table's columns plus `write_time`, `change_id`, `deleted` and
        `cell_name`. It applies to a row if any clustering column is set, and to the partition
        otherwise. It writes or deletes the column in `cell_name`, or all columns if that is null.
        Rows of an existing table are writes with a null `write_time`, older than any change.

        The latest write wins, with ties broken by the highest `change_id`. A delete hides values
        written at or before its timestamp. A partition with a static value but no rows produces
        a single static-only row.
        """
        key_cols = list(self.partition_key)
        write_time = F.col("write_time")
        is_row_change = _any_not_null(self.clustering)
        partitions = (
            changes.filter(~is_row_change)
            .groupBy(*key_cols)
            .agg(*_latest_write_aggregates(self.statics))
        )
        partitions = Lookup.stored(
            partitions.withColumns(_visible_values(self.statics)).withColumnRenamed(
                "_wiped", "_dropped"
            )
        )
        row_marker = F.max(F.when(~F.col("deleted"), F.struct(write_time))).alias(
            "_written"
        )
        rows = (
            changes.filter(is_row_change)
            .groupBy(*key_cols, *self.clustering)
            .agg(row_marker, *_latest_write_aggregates(self.cells))
        )
        output_cols = [*key_cols, *self.clustering, *self.cells, *self.statics]
        rows = materialize(
            partitions.join_onto(rows, key_cols)
            .withColumn("_wiped", F.greatest("_wiped", "_dropped"))
            .filter(
                F.isnotnull("_written")
                & _is_newer_than_delete(F.col("_written"), F.col("_wiped"))
            )
            .withColumns(_visible_values(self.cells))
            .select(*output_cols)
        )
        has_static = _any_not_null(self.statics)
        static_only_rows = partitions.rows.filter(has_static).join(
            rows[key_cols].distinct(), key_cols, "left_anti"
        )
        return rows.unionByName(
            static_only_rows.drop("_dropped"), allowMissingColumns=True
        )


PROFILE_ITEMS = WideLayout(
    ["profile_id"], ["collection_name", "item"], ["item_value"], ["status", "followers"]
)


def profile_item_changes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Convert profiles and their change log to `PROFILE_ITEMS` changes for settings and topics."""
    op, cell_name = F.col("op"), F.col("cell_name")
    settings, topics = (
        F.lit(name).alias("collection_name") for name in ("settings", "topics")
    )
    setting_entries = profiles.select("profile_id", settings, F.posexplode("settings"))
    snapshot_writes = [
        profiles.select("profile_id", "status", "followers"),
        setting_entries.select(*setting_entries.columns[:3], "col.*")
        .toDF("profile_id", "collection_name", "change_id", "item", "item_value")
        .dropna(subset="item"),
        profiles.select(
            "profile_id", topics, F.explode("topics").alias("item")
        ).dropna(),
    ]
    is_setting = op.isin("map_put", "map_delete")
    is_topic = op.isin("set_add", "set_remove")
    item = F.when(is_setting, F.col("map_key")).when(is_topic, F.col("new_value"))
    is_status = op.isin("set", "delete") & (cell_name == "status")
    change_log = changes.filter(
        item.isNotNull() | is_status | ((op == "delete") & cell_name.isNull())
    ).select(
        "profile_id",
        "write_time",
        "change_id",
        op.isin("delete", "map_delete", "set_remove").alias("deleted"),
        F.when(is_status, cell_name).alias("cell_name"),
        F.when(is_setting, settings).when(is_topic, topics).alias("collection_name"),
        item.alias("item"),
        F.when(is_setting, F.col("new_value")).alias("item_value"),
        F.when(is_status, F.col("new_value")).alias("status"),
    )
    for writes in snapshot_writes:
        change_log = change_log.unionByName(
            writes.withColumn("deleted", F.lit(False)), allowMissingColumns=True
        )
    return change_log


def _any_not_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnotnull, columns), F.lit(False))


def _latest_write_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for the latest full delete and each column's latest write and delete."""
    deleted = F.col("deleted")
    cell_name = F.col("cell_name")
    write_time = F.col("write_time")

    def aggregate_cell(name: str) -> Column:
        sort_key = F.when(
            ~deleted & (cell_name.isNull() | (cell_name == name)),
            F.struct(write_time, "change_id"),
        )
        latest_write = F.max_by(
            F.struct(write_time, F.col(name).alias("value")), sort_key
        ).alias("write")
        return F.struct(
            latest_write,
            F.max(F.when(deleted & (cell_name == name), write_time)).alias("deleted"),
        )

    full_delete_time = F.max(F.when(deleted & cell_name.isNull(), write_time)).alias(
        "_wiped"
    )
    return [full_delete_time, *(aggregate_cell(name).alias(name) for name in columns)]


def _is_newer_than_delete(write: Column, deleted_at: Column) -> Column:
    return deleted_at.isNull() | (write["write_time"] > deleted_at)


def _visible_values(columns: Sequence[str]) -> dict[str, Column]:
    def resolve_value(cell: Column) -> Column:
        deleted_at = F.greatest(cell["deleted"], "_wiped")
        return F.when(
            _is_newer_than_delete(cell["write"], deleted_at), cell["write"]["value"]
        )

    return {name: resolve_value(F.col(name)) for name in columns}
