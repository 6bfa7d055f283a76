"""Queries and maintenance jobs for the profile table, each run against one data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.operators import ranking
from signalflow.operators.ranking import SortKey
from signalflow.plans.lineage import scratch_folder
from signalflow.profiles import cells, jobs, wide
from signalflow.profiles.guarded import Condition, Guard
from signalflow.sources.catalog import load, table_path
from signalflow.sources.tables import read_table
from signalflow.streaming.runner import StreamSettings

QUERY_TIME = datetime(2024, 3, 9, tzinfo=UTC)
PAGE_CURSOR = ("active", datetime(2018, 1, 1, tzinfo=UTC), 0)
SLICE_RANGES = [
    (datetime(2024, 2, 25, tzinfo=UTC), datetime(2024, 2, 28, tzinfo=UTC)),
    (datetime(2024, 2, 27, tzinfo=UTC), datetime(2024, 3, 1, tzinfo=UTC)),
    (datetime(2024, 3, 5, tzinfo=UTC), datetime(2024, 3, 6, tzinfo=UTC)),
]
GUARDS = [
    Guard(
        "set",
        "status",
        [Condition("status", "!=", "closed"), Condition("followers", ">=", 10)],
    ),
    Guard(
        "set",
        "tier",
        [
            Condition("status", "in", ["active", "idle"]),
            Condition("followers", ">", 100),
        ],
    ),
    Guard("delete", "status", [Condition("followers", "<=", 1000)]),
    Guard("delete", "tier", [Condition("followers", "<=", 1000)]),
    Guard(
        "delete",
        None,
        [Condition("tier", "=", "free"), Condition("followers", "<", 500)],
    ),
]


def select_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active or idle profiles with over 20 followers, the music topic and a theme set."""
    filtered_profiles = load(spark, data_dir, "user_profiles").filter(
        F.col("status").isin("active", "idle")
        & (F.col("followers") > 20)
        & F.array_contains("topics", "music")
        & F.array_contains("settings.map_key", "theme")
    )
    themes = F.filter("settings", lambda entry: entry["map_key"] == "theme")
    return filtered_profiles.select(
        "profile_id",
        F.col("display_name").alias("shown_name"),
        "followers",
        "address.city",
        F.try_element_at(themes, F.lit(-1))["map_value"].alias("theme"),
    )


def ordered_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 profiles after the cursor, ordered by status, join time descending and ID."""
    sort_keys = [
        SortKey("status"),
        SortKey("joined_at", descending=True),
        SortKey("profile_id"),
    ]
    page = ranking.ordered_page(
        load(spark, data_dir, "user_profiles"), sort_keys, 100, PAGE_CURSOR
    )
    return page.select("row_no", "profile_id", "status", "joined_at", "handle")


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (`profile_id`, `cell_name`) pairs in the change log."""
    return (
        load(spark, data_dir, "profile_changes")
        .select("profile_id", "cell_name")
        .distinct()
    )


def slice_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's five latest changes with a write time in `SLICE_RANGES`."""
    columns = ["change_id", "write_time", "op"]
    changes = load(spark, data_dir, "profile_changes").select("profile_id", *columns)
    latest_changes = ranking.slice_partitions(
        changes,
        ["profile_id"],
        ["write_time", "change_id"],
        SLICE_RANGES,
        5,
        reverse=True,
    )
    return latest_changes.select("profile_id", "row_no", *columns)


def merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates using last-write-wins per column and return the stored table."""
    target_path = scratch_folder(spark, "merged")
    jobs.merge_updates(spark, *_input_paths(data_dir), target_path)
    return read_table(spark, target_path)


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that remain visible after applying all set and delete operations."""
    profiles = load(spark, data_dir, "user_profiles")
    changes = load(spark, data_dir, "profile_changes")
    return cells.visible_cells(cells.merge_writes(profiles, changes))


def expire_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the written values that have not expired at `QUERY_TIME`, with their remaining TTL."""
    return cells.expire_cells(load(spark, data_dir, "profile_changes"), QUERY_TIME)


def fold_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of each counter by summing its increments."""
    return cells.fold_counters(load(spark, data_dir, "profile_changes"))


def update_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's list, set and map columns after applying all element changes."""
    return jobs.update_collections(spark, *_input_paths(data_dir))


def conditional_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply conditional status upserts and return the outcome of each."""
    target_path = scratch_folder(spark, "conditional")
    return jobs.conditional_upsert(spark, *_input_paths(data_dir), target_path)


def apply_guarded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts and conditional updates and deletes, and return the outcome of each."""
    paths = *_input_paths(data_dir), scratch_folder(spark, "guarded")
    return jobs.apply_guarded_changes(spark, *paths, [cells.KEY], GUARDS, "status")


def merge_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's current settings and topics as rows, with its status and followers."""
    tables = (
        load(spark, data_dir, name) for name in ("user_profiles", "profile_changes")
    )
    target_path = scratch_folder(spark, "wide")
    jobs.write_wide_table(
        wide.profile_item_changes(*tables), target_path, wide.PROFILE_ITEMS
    )
    return read_table(spark, target_path)


def stream_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the entire change stream and return the table with TTLs evaluated at `QUERY_TIME`."""
    output_dir = scratch_folder(spark, "profiles")
    settings = StreamSettings(f"{output_dir}/checkpoint")
    jobs.keep_profile_table(
        spark, *_input_paths(data_dir), f"{output_dir}/table", settings
    )
    return jobs.read_profile_table(spark, f"{output_dir}/table", QUERY_TIME)


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the profiles to a new schema and return the stored table."""
    schema = """
        profile_id bigint, login_name string, followers bigint, balance decimal(20,4),
        joined_on date, zip int, email string, topics array<string>
    """
    renamed_from = {
        "login_name": "handle",
        "joined_on": "joined_at",
        "zip": "address.zip",
    }
    source = table_path(data_dir, "user_profiles")
    target = scratch_folder(spark, "conformed")
    jobs.conform_table(spark, source, target, schema, ["profile_id"], renamed_from)
    return read_table(spark, target)


def _input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "user_profiles"), table_path(
        data_dir, "profile_changes"
    )
