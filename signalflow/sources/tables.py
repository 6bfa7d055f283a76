"""Read any supported table by location and append polled snapshots to a collection."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from signalflow.sources.collection import INDEX_DAY, Collection
from signalflow.sources.filesystem import Folder
from signalflow.sources.keyed_table import KeyedTable, MergeRule

# Process a backlog in batches of this size to limit reprocessing after a failure.
BATCH_BYTES = 8 * 2**30


def read_table(spark: SparkSession, location: str, **jdbc_options: str) -> DataFrame:
    """Read a keyed table, a collection, plain Parquet, or `jdbc:<url>#<table>`.

    Pass Spark's `partitionColumn`, `lowerBound`, `upperBound` and `numPartitions` to read a
    large JDBC table in parallel.
    """
    if location.startswith("jdbc:"):
        url, _, table = location.rpartition("#")
        return spark.read.jdbc(url, table, properties=jdbc_options)
    for table in (KeyedTable(spark, location), Collection(spark, location)):
        if table.exists():
            return table.read()
    return spark.read.parquet(location)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a streaming reader with recursive file lookup and a per-batch file or byte limit."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    reader = file_stream_reader(spark, files_per_batch).schema(schema)
    if not Folder(spark, path).is_file():
        return reader.parquet(path)
    # The file source requires a directory or a glob, so wrap the file name in a glob pattern.
    parent, slash, name = path.rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def upsert_results(
    results: DataFrame, table: str, keys: Sequence[str], overwrite: bool = False
) -> DataFrame:
    """Upsert results by key, or replace all rows if `overwrite`, and return the rows written."""
    target = KeyedTable(results.sparkSession, table)
    target.create(results.schema, MergeRule(keys))
    return target.overwrite(results) if overwrite else target.upsert(results)


def list_unused_parts(spark: SparkSession, table: str) -> str:
    """List the directories of a keyed table that its current version no longer references."""
    return "\n".join(KeyedTable(spark, table).unused_parts())


def compact_collection(
    spark: SparkSession,
    collection: str,
    first_open_day: date,
    rows_per_file: int = 5_000_000,
) -> str:
    """Compact a collection's closed daily partitions and list the superseded directories."""
    target = Collection(spark, collection, INDEX_DAY)
    target.compact(first_open_day, rows_per_file)
    return "\n".join(target.unused_folders())


def append_poll(rows: DataFrame, collection: str, at: datetime) -> None:
    """Append rows to a collection with the poll timestamp in `ts`.

    The write is idempotent for a given timestamp. Naive datetimes are treated as UTC.
    """
    at = at.astimezone(UTC) if at.tzinfo else at.replace(tzinfo=UTC)
    snapshot_df = rows.withColumns({"ts": F.lit(at), INDEX_DAY: F.lit(at.date())})
    target = Collection(rows.sparkSession, collection, INDEX_DAY)
    target.append(snapshot_df, f"poll-{at:%Y%m%dT%H%M%S%f}")


def poll_table(spark: SparkSession, table: str, collection: str, at: datetime) -> None:
    """Append a full, timestamped table snapshot to a collection for use in dashboards."""
    append_poll(read_table(spark, table), collection, at)


def read_polls(spark: SparkSession, collection: str) -> DataFrame:
    """Read all polls in a collection, flagging rows from the most recent with `is_latest`."""
    polls = Collection(spark, collection).read()
    return polls.withColumn("is_latest", F.col("ts") == polls.agg(F.max("ts")).scalar())
