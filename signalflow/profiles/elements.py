"""Element-level changes to a profile's list (`links`), set (`topics`) and map (`settings`).

Changes are merged without sequential replay. Every element has a stable key: its value in the set,
its key in the map, or its position in the list, where appends count up from 0 and prepends count
down from -1. Each key is resolved by last-write-wins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.operators.keyed import latest_by_key
from signalflow.operators.schemas import union_sources
from signalflow.operators.sequences import MAX_SEGMENT_ROWS, running_totals
from signalflow.profiles.cells import KEY

LIST_OPS = ("list_append", "list_prepend", "list_set")
SET_OPS = ("set_add", "set_remove")
MAP_OPS = ("map_put", "map_delete")

# Stored elements are treated as writes with a null write time and their position as change id.
_ORDER = ["write_time", "change_id"]


def update_collections(
    profiles: DataFrame, changes: DataFrame, max_segment_rows: int = MAX_SEGMENT_ROWS
) -> DataFrame:
    """Apply changes in write-time order and return each profile's list, set and map.

    Null elements are dropped. Changes with a missing required value or an out-of-range list index
    are ignored. The set and map are returned sorted.
    """
    collection_changes = changes.filter(F.col("op").isin(*LIST_OPS, *SET_OPS, *MAP_OPS))
    writes = union_sources(
        {
            "links": _list_writes(profiles, changes, max_segment_rows),
            "topics": _set_writes(profiles, changes),
            "settings": _map_writes(profiles, changes),
            "none": profiles.select(KEY).union(collection_changes.select(KEY)),
        },
        "collection",
    )
    latest_writes = latest_by_key(
        writes, [KEY, "collection", "position", "name"], _ORDER
    )

    def collect_sorted(collection: str, element: Column) -> Column:
        is_member = (F.col("collection") == collection) & F.col("value").isNotNull()
        return F.sort_array(F.collect_list(F.when(is_member, element)))

    entry = F.struct(F.col("name").alias("map_key"), F.col("value").alias("map_value"))
    return latest_writes.groupBy(KEY).agg(
        collect_sorted("links", F.struct("position", "value"))["value"].alias("links"),
        collect_sorted("topics", F.col("value")).alias("topics"),
        collect_sorted("settings", entry).alias("settings"),
    )


def _list_writes(
    profiles: DataFrame, changes: DataFrame, max_segment_rows: int
) -> DataFrame:
    op, index = F.col("op"), F.col("list_index")
    stored = profiles.select(
        KEY,
        F.lit("list_append").alias("op"),
        F.posexplode("links").alias("change_id", "value"),
    )
    updates = changes.filter(op.isin(*LIST_OPS)).select(
        KEY, *_ORDER, op, index, F.col("new_value").alias("value")
    )
    log = (
        updates.distinct()
        .unionByName(stored, allowMissingColumns=True)
        .dropna(subset=["value"])
    )
    with_counts = running_totals(
        log,
        KEY,
        _ORDER,
        max_segment_rows,
        appended=(op == "list_append").cast("int"),
        prepended=(op == "list_prepend").cast("int"),
    )
    appended = F.col("appended")
    prepended = F.col("prepended")
    position = (
        F.when(op == "list_append", appended - 1)
        .when(op == "list_prepend", -prepended)
        .when((index >= 0) & (index < appended + prepended), index - prepended)
    )
    writes = with_counts.select(KEY, *_ORDER, position.alias("position"), "value")
    return writes.dropna(subset=["position"])


def _set_writes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    stored = profiles.select(KEY, F.explode("topics").alias("name"))
    updates = _put_and_remove_writes(changes, F.col("new_value"), *SET_OPS)
    writes = updates.unionByName(
        stored.withColumn("value", F.col("name")), allowMissingColumns=True
    )
    return writes.dropna(subset=["name"])


def _map_writes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    entries = profiles.select(KEY, F.posexplode("settings").alias("change_id", "entry"))
    stored = entries.select(
        KEY,
        "change_id",
        F.col("entry.map_key").alias("name"),
        F.col("entry.map_value").alias("value"),
    )
    updates = _put_and_remove_writes(changes, F.col("map_key"), *MAP_OPS)
    return updates.unionByName(stored.dropna(), allowMissingColumns=True).dropna(
        subset=["name"]
    )


def _put_and_remove_writes(
    changes: DataFrame, key: Column, put_op: str, remove_op: str
) -> DataFrame:
    """Convert non-null puts to writes, and removals to tombstones (writes of null)."""
    value = F.when(F.col("op") == put_op, F.col("new_value"))
    updates = changes.filter(F.col("op").isin(put_op, remove_op))
    valid_updates = updates.filter(value.isNotNull() | (F.col("op") == remove_op))
    return valid_updates.select(KEY, *_ORDER, key.alias("name"), value.alias("value"))
