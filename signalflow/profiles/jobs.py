"""Jobs that maintain and migrate the profile table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.operators.schemas import conform
from signalflow.plans.lineage import materialize
from signalflow.profiles import cells, conditional, elements, guarded
from signalflow.profiles.wide import WideLayout
from signalflow.sources.catalog import SCHEMAS
from signalflow.sources.keyed_table import KeyedTable, MergeRule
from signalflow.sources.tables import read_table, stream_table, upsert_results
from signalflow.streaming.runner import StreamSettings, run_stream


def merge_updates(
    spark: SparkSession, profiles: str, changes: str, target: str
) -> None:
    """Write the profiles with the latest value and write time of each updated column."""
    merged = cells.merge_updates(
        read_table(spark, profiles), read_table(spark, changes)
    )
    upsert_results(merged, target, [cells.KEY], overwrite=True)


def update_collections(spark: SparkSession, profiles: str, changes: str) -> DataFrame:
    """Apply element-level changes to the list, set and map of every profile."""
    return elements.update_collections(
        read_table(spark, profiles), read_table(spark, changes)
    )


def conditional_upsert(
    spark: SparkSession, profiles: str, changes: str, target: str
) -> DataFrame:
    """Apply conditional changes, write the profiles to `target` and return each change's outcome."""
    table = read_table(spark, profiles)
    outcomes = materialize(
        conditional.conditional_outcomes(table, read_table(spark, changes))
    )
    upsert_results(
        conditional.apply_outcomes(table, outcomes), target, [cells.KEY], overwrite=True
    )
    return outcomes


def apply_guarded_changes(
    spark: SparkSession,
    table: str,
    changes: str,
    target: str,
    keys: list[str],
    guards: Sequence[guarded.Guard | str],
    inserted_cell: str,
) -> DataFrame:
    """Apply updates and deletes whose conditions hold, write the table and return each outcome.

    A guard may be given as JSON, like ["set", "tier", [["status", "in", ["active", "idle"]]]].
    """
    parsed_guards = [
        guarded.Guard.from_json(g) if isinstance(g, str) else g for g in guards
    ]
    df = read_table(spark, table)
    log = read_table(spark, changes)
    outcomes = materialize(
        guarded.guarded_outcomes(df, log, keys, parsed_guards, inserted_cell)
    )
    upsert_results(
        guarded.apply_guarded(df, outcomes, keys), target, keys, overwrite=True
    )
    field_names = outcomes.schema["after"].dataType.names
    after_columns = (
        F.col("after")[name].alias(f"{name}_after") for name in field_names
    )
    return outcomes.select(
        "change_id", *keys, "applied", "exists_after", *after_columns
    )


def merge_wide_table(
    spark: SparkSession, changes: str, target: str, layout: WideLayout
) -> None:
    """Build a wide table from a change log of row, cell and partition writes and deletes."""
    write_wide_table(read_table(spark, changes), target, layout)


def write_wide_table(changes: DataFrame, target: str, layout: WideLayout) -> None:
    """Overwrite a keyed table with the result of `WideLayout.merge`."""
    keys = [*layout.partition_key, *layout.clustering]
    upsert_results(layout.merge(changes), target, keys, overwrite=True)


def keep_profile_table(
    spark: SparkSession, profiles: str, changes: str, table: str, stream: StreamSettings
) -> None:
    """Merge a stream of possibly out-of-order sets and deletes into a table seeded from `profiles`.

    The table stores each cell's latest write, including tombstones. Use `read_profile_table` to
    read the live values.
    """
    state = KeyedTable(spark, table)
    state.create_from(
        cells.initial_state(read_table(spark, profiles)), cells.LAST_WRITE_WINS
    )
    log = stream_table(spark, changes, SCHEMAS["profile_changes"], stream.batch_size)
    run_stream(cells.cell_writes(log), state.upsert, stream)


def read_profile_table(spark: SparkSession, table: str, as_of: datetime) -> DataFrame:
    """Read a streamed profile table, excluding values that are deleted or expired at `as_of`."""
    return cells.live_rows(KeyedTable(spark, table).read(), as_of)


def conform_table(
    spark: SparkSession,
    source: str,
    target: str,
    schema: str,
    keys: list[str],
    renamed_from: dict[str, str] | None = None,
    reset: bool = False,
    truncate: bool = False,
) -> None:
    """Copy a table to a target with a new schema, adding, dropping, renaming and casting columns.

    The target is created if missing. Otherwise rows are upserted, preserving target-only rows,
    unless the target is emptied (`truncate`) or recreated with the given schema (`reset`). Raises
    `ValueError` before writing if the converted rows have duplicate keys, to prevent data loss.
    """
    df = conform(read_table(spark, source), schema, renamed_from)
    if (
        duplicate := df.groupBy(F.struct(*keys).alias("key"))
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"{duplicate['count']} rows would share the key {duplicate.key.asDict()}"
        )
    table = KeyedTable(spark, target)
    if reset or not table.exists():
        table.create_from(df, MergeRule(keys), reset)
    elif truncate:
        table.overwrite(df)
    else:
        table.upsert(df)
