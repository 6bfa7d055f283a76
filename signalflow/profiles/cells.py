"""Last-write-wins columns with tombstones and TTL expiry, and counters.

A cell's state is its maximum write: a struct ordered by write time, then delete flag (deletes win
ties), then change id. Taking the maximum is order-independent and idempotent, so the same merge
works for batch, streaming and replay, and a tombstone still shadows older writes that arrive late.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.sources.keyed_table import MergeRule

KEY = "profile_id"
CELLS = ("display_name", "status", "tier")
LAST_WRITE_WINS = MergeRule([KEY], "max")

_WRITE_TYPE = "struct<write_time timestamp, deleted boolean, change_id bigint, value string, ttl_seconds int>"


def initial_state(profiles: DataFrame, cells: Sequence[str] = CELLS) -> DataFrame:
    """Convert table values to writes with a null write time, which sort before every change."""

    def to_initial_write(name: str) -> Column:
        write = F.struct(F.lit(None), F.lit(False), F.lit(None), name, F.lit(None))
        return write.cast(_WRITE_TYPE).alias(name)

    return profiles.select(KEY, *map(to_initial_write, cells))


def cell_writes(changes: DataFrame, cells: Sequence[str] = CELLS) -> DataFrame:
    """Convert sets and deletes to the state schema. A delete with no cell name covers all cells."""
    op, cell = F.col("op"), F.col("cell_name")
    is_row_delete = (op == "delete") & cell.isNull()
    cell_changes = changes.filter(
        (op.isin("set", "delete") & cell.isin(*cells)) | is_row_delete
    )
    writes = [
        F.when((cell == name) | is_row_delete, _write()).alias(name) for name in cells
    ]
    return cell_changes.select(KEY, *writes)


def merge_writes(
    profiles: DataFrame, changes: DataFrame, cells: Sequence[str] = CELLS
) -> DataFrame:
    """Return the state of every profile after merging all changes."""
    return LAST_WRITE_WINS.merge(
        [initial_state(profiles, cells), cell_writes(changes, cells)]
    )


def merge_updates(
    profiles: DataFrame, changes: DataFrame, cells: Sequence[str] = CELLS
) -> DataFrame:
    """Apply only `set` changes; return each cell's latest value (even null) and `<cell>_time`."""
    state = merge_writes(profiles, changes.filter(F.col("op") == "set"), cells)
    columns = []
    for name in cells:
        write = F.col(name)
        columns += [
            write["value"].alias(name),
            write["write_time"].alias(f"{name}_time"),
        ]
    return state.select(KEY, *columns)


def visible_cells(state: DataFrame) -> DataFrame:
    """Return one row per cell whose latest write has a non-null value, ignoring TTL."""
    cells = state.unpivot([KEY], state.drop(KEY).columns, "cell_name", "write")
    return cells.filter(F.col("write.value").isNotNull()).select(
        KEY, "cell_name", F.col("write.value").alias("cell_value"), "write.write_time"
    )


def live_rows(state: DataFrame, as_of: datetime) -> DataFrame:
    """Return the table at `as_of`, nulling deleted and expired cells and dropping all-null rows."""
    values = {name: _live_value(F.col(name), as_of) for name in state.drop(KEY).columns}
    return state.withColumns(values).dropna(how="all", subset=list(values))


def expire_cells(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each cell's latest `set` value, if unexpired, with `seconds_left` rounded down.

    Covers every cell name, not just those in `CELLS`.
    """
    set_changes = changes.filter(
        (F.col("op") == "set") & F.col("cell_name").isNotNull()
    )
    latest_writes = set_changes.groupBy(KEY, "cell_name").agg(
        F.max(_write()).alias("write")
    )
    write = F.col("write")
    return latest_writes.select(
        KEY,
        "cell_name",
        _live_value(write, as_of).alias("cell_value"),
        F.floor(_remaining_ttl_micros(write, as_of) / 1_000_000).alias("seconds_left"),
    ).filter(F.col("cell_value").isNotNull())


def fold_counters(changes: DataFrame) -> DataFrame:
    """Return each counter's `total` and number of `increments`, deduplicating redeliveries."""
    increments = changes.filter(F.col("op") == "increment")
    deduplicated = (
        increments.select("change_id", KEY, "cell_name", "delta").dropna().distinct()
    )
    return deduplicated.groupBy(KEY, "cell_name").agg(
        F.sum("delta").alias("total"), F.count("*").alias("increments")
    )


def _write() -> Column:
    is_delete = F.col("op") == "delete"
    value = F.when(~is_delete, F.col("new_value"))
    return F.struct("write_time", is_delete, "change_id", value, "ttl_seconds").cast(
        _WRITE_TYPE
    )


def _remaining_ttl_micros(write: Column, as_of: datetime) -> Column:
    """Return the microseconds until a write expires, or null if it has no positive TTL."""
    age = F.unix_micros(F.lit(as_of)) - F.unix_micros(write["write_time"])
    return F.when(
        write["ttl_seconds"] > 0, write["ttl_seconds"].cast("bigint") * 1_000_000 - age
    )


def _live_value(write: Column, as_of: datetime) -> Column:
    return F.when(_remaining_ttl_micros(write, as_of) <= 0, None).otherwise(
        write["value"]
    )
