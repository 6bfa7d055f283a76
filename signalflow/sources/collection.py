"""Append-only Parquet datasets with idempotent batch writes."""

import hashlib
import json
import math
from datetime import UTC, date, datetime, timedelta
from itertools import chain
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from signalflow.functions.numbers import total
from signalflow.plans.lookups import size_in_bytes
from signalflow.session import session_setting
from signalflow.sources.filesystem import Folder

INDEX_DAY = "index_day"
_LABEL = "append_label"
_SCHEMAS = "_schemas"

# Each compacted directory has a manifest listing the batch directories it replaces.
_COMPACTED = f"{_LABEL}=compacted-"
_REPLACED = "_replaced.json"

_TARGET_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file buffers rows, so a task processing a full input split may write only a few at once.
_MAX_FILES_UNSHUFFLED = 4

# Safety limit in case the shuffle assigns many partitions to one task; beyond it, Spark sorts rows.
_MAX_OPEN_FILES = 16


class Collection:
    """A multi-schema dataset stored under `<path>/[<column>=<value>/]append_label=<label>/`.

    The layout is plain partitioned Parquet, so other tools can read it and filters on the
    partition column benefit from partition pruning. It requires atomic directory renames and
    supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = [partition_by] if partition_by else []

    def exists(self) -> bool:
        return self._folder.exists(_SCHEMAS)

    def declare(self, schema: StructType) -> None:
        """Register a schema so that readers do not have to infer it from every data file."""
        digest = hashlib.sha256(schema.simpleString().encode()).hexdigest()
        schema_file = f"{_SCHEMAS}/{digest}.json"
        if not self._folder.exists(schema_file):
            _fields_by_name([*self._shapes(), schema])
            self._folder.create_text(schema_file, schema.json())

    def append(self, df: DataFrame, label: str) -> None:
        """Idempotently append a batch identified by `label`.

        Rows are written to a staging directory and committed one partition at a time. A retry
        after a failure commits only the partitions that are still missing.
        """
        self.declare(df.schema)
        with self._folder.staging() as staging:
            _write(df, self._partition_by, self._folder / staging)
            self._move_in(staging, label)

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column, ahead of transformations that widen the rows.

        One pass estimates the files that would be written without a shuffle. Rows are shuffled
        only if the average file is below Spark's target size or one task would write too many.
        """
        stats = _estimate_unshuffled_files(df, self._partition_by)
        parse_bytes = (
            self._spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        target_size = parse_bytes(df.sparkSession.conf.get(_TARGET_SIZE_CONF))
        if (
            stats.size >= stats.number * target_size
            and stats.most_in_task <= _MAX_FILES_UNSHUFFLED
        ):
            return df
        return df.hint("rebalance", stats.partitions, *self._partition_by)

    def append_checked(
        self, df: DataFrame, label: str, quarantine: Self, gathered: bool = False
    ) -> None:
        """Append rows whose `reject` struct is null, and send the non-null structs to `quarantine`.

        Valid and rejected rows are written in one pass, avoiding caching or recomputation.
        Set `gathered` if `df` comes from `gather` and has not been shuffled since.
        """
        self.declare(df.drop("reject").schema)
        with self._folder.staging() as staging:
            flagged_df = df.withColumn("rejected", F.col("reject").isNotNull())
            path = self._folder / f"{staging}/rows"
            _write(flagged_df, ["rejected", *self._partition_by], path, gathered)
            staged_df = self._spark.read.schema(flagged_df.schema).parquet(path)
            quarantine.append(staged_df.filter("rejected").select("reject.*"), label)
            self._move_in(f"{staging}/rows/rejected=false", label)

    def compact(self, first_open_day: date, rows_per_file: int) -> None:
        """Compact daily partitions before `first_open_day` that have new batches.

        Each is rewritten into as few files as its rows need and committed with one atomic rename.
        After a failure at any point, every row is still read exactly once, and replays of replaced
        batches are still detected. Replaced directories are deleted if this instance wrote them;
        the rest are reported by `unused_folders`. Do not compact a collection that a stream is
        reading.
        """
        closed_days = (
            day
            for day in self._folder.children()
            if day < f"{INDEX_DAY}={first_open_day}"
        )
        active_dirs = {day: self._live(day) for day in closed_days}
        dirs_to_compact = {
            day: dirs
            for day, dirs in active_dirs.items()
            if any(_COMPACTED not in d for d in dirs)
        }
        if dirs_to_compact:
            self._rewrite(dirs_to_compact, rows_per_file)
        for name in self._unused():
            self._folder.discard(name)

    def unused_folders(self) -> list[str]:
        """Return paths superseded by compaction. External readers see their rows as duplicates."""
        return [self._folder / name for name in self._unused()]

    def files_per_day(self) -> DataFrame:
        """Return the row count (`rows`) and data file count (`files`) for each `index_day`."""
        return _count_files(self._scan(self._readable()))

    def read_between(
        self, time_col: str, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read rows with `time_col` in [start, end). `index_day` must be that column's UTC date."""
        inclusive_end = end and end - timedelta.resolution
        df = self.read_days(
            *(ts and ts.astimezone(UTC).date() for ts in (start, inclusive_end))
        )
        df = df.filter(F.col(time_col) >= start) if start else df
        return df.filter(F.col(time_col) < end) if end else df

    def read_days(self, start_date: date | None, end_date: date | None) -> DataFrame:
        """Read rows in an inclusive date range, pruning all other partitions."""
        df = self.read()
        if start_date:
            df = df.filter(F.col(INDEX_DAY) >= start_date)
        if end_date:
            df = df.filter(F.col(INDEX_DAY) <= end_date)
        return df

    def read(self) -> DataFrame:
        """Read all rows, merging schemas by column name and filling missing columns with null."""
        return self._scan(self._readable())

    def _scan(self, dirs: list[str]) -> DataFrame:
        fields = _fields_by_name(self._shapes())
        if not fields:
            raise FileNotFoundError(f"no collection at {self._folder.path}")
        reader = self._spark.read.schema(StructType(list(fields.values())))
        paths = (self._folder / name for name in dirs)
        return (
            reader.option("basePath", self._folder.path).parquet(*paths).select(*fields)
        )

    def _readable(self) -> list[str]:
        """Return the directories to scan so that every row is read exactly once."""
        days_with_stale_dirs = {name.partition("/")[0] for name in self._unused()}
        days = self._folder.children() if days_with_stale_dirs else [""]
        return [
            name
            for day in days
            for name in (self._live(day) if day in days_with_stale_dirs else [day])
        ]

    def _live(self, day: str) -> list[str]:
        existing_dirs = {f"{day}/{batch}" for batch in self._folder.children(day)}
        return sorted(existing_dirs - self._replaced(day))

    def _replaced(self, day: str) -> set[str]:
        manifests = self._folder.matching(f"{day}/{_COMPACTED}*/{_REPLACED}")
        return {
            name
            for path in manifests
            for name in json.loads(self._folder.read_text(path))
        }

    def _unused(self) -> list[str]:
        replaced_dirs = self._replaced(f"{INDEX_DAY}=*")
        days = sorted({name.partition("/")[0] for name in replaced_dirs})
        existing_dirs = (
            f"{day}/{batch}" for day in days for batch in self._folder.children(day)
        )
        return [name for name in existing_dirs if name in replaced_dirs]

    def _rewrite(self, dirs_by_day: dict[str, list[str]], rows_per_file: int) -> None:
        df = self._scan(list(chain.from_iterable(dirs_by_day.values())))
        day_stats = _count_files(df).collect()
        target_counts = [
            (day, min(num_files, math.ceil(num_rows / rows_per_file)))
            for day, num_rows, num_files in day_stats
        ]
        num_files = F.create_map(*map(F.lit, chain.from_iterable(target_counts)))[
            F.col(INDEX_DAY)
        ]
        salted_df = df.withColumn("_file", F.monotonically_increasing_id() % num_files)
        salted_df = salted_df.repartition(
            sum(count for _, count in target_counts), INDEX_DAY, "_file"
        )
        with self._folder.staging() as staging:
            salted_df.drop("_file").write.partitionBy(INDEX_DAY).parquet(
                self._folder / staging
            )
            for day, dirs in dirs_by_day.items():
                replaced_dirs = sorted(self._replaced(day).union(dirs))
                self._folder.create_text(
                    f"{staging}/{day}/{_REPLACED}", json.dumps(replaced_dirs)
                )
                self._folder.move(
                    f"{staging}/{day}", f"{day}/{_COMPACTED}{len(replaced_dirs)}"
                )

    def _shapes(self) -> list[StructType]:
        texts = (
            self._folder.read_text(f"{_SCHEMAS}/{n}")
            for n in self._folder.children(_SCHEMAS)
        )
        return [StructType.fromJson(json.loads(text)) for text in texts]

    def _move_in(self, staging_dir: str, label: str) -> None:
        for partition in (
            self._folder.children(staging_dir) if self._partition_by else ["."]
        ):
            source = f"{staging_dir}/{partition}"
            target = f"{partition}/{_LABEL}={label}"
            is_compacted = INDEX_DAY in self._partition_by and target in self._replaced(
                partition
            )
            if self._folder.exists(source) and not (
                is_compacted or self._folder.exists(target)
            ):
                self._folder.move(source, target)


def _write(
    df: DataFrame, partition_by: list[str], path: str, gathered: bool = False
) -> None:
    """Write Parquet, rebalancing first to avoid one small file per task and partition.

    If `gathered` is set, skip the rebalance and use concurrent file writers instead of sorting.
    Spark may split those tasks but not coalesce them, so each writes only a few files.
    """
    if gathered:
        with (
            session_setting(df.sparkSession, _CONCURRENT_WRITERS_CONF, _MAX_OPEN_FILES),
            session_setting(df.sparkSession, _COALESCE_PARTITIONS_CONF, False),
        ):
            df.write.partitionBy(*partition_by).parquet(path)
    else:
        df = df.hint("rebalance", *partition_by) if partition_by else df
        df.write.partitionBy(*partition_by).parquet(path)


def _estimate_unshuffled_files(df: DataFrame, partition_by: list[str]) -> Row:
    """Estimate output file statistics, assuming one file per task and partition.

    Return the file count (`number`), total bytes (`size`), maximum files per task (`most_in_task`)
    and partition count (`partitions`). Rows with a null partition value are excluded.
    """
    grouped = df.groupBy(F.spark_partition_id().alias("_task"), *partition_by)
    files_df = grouped.agg(size_in_bytes(df).alias("_size")).dropna(subset=partition_by)
    files_df = files_df.withColumn(
        "_in_task", F.count("*").over(Window.partitionBy("_task"))
    )
    return files_df.agg(
        F.count("*").alias("number"),
        total("_size").alias("size"),
        F.coalesce(F.max("_in_task"), F.lit(0)).alias("most_in_task"),
        F.count_distinct(*partition_by).alias("partitions"),
    ).first()


def _count_files(scan_df: DataFrame) -> DataFrame:
    num_files = F.count_distinct("_metadata.file_path").alias("files")
    return scan_df.groupBy(INDEX_DAY).agg(F.count("*").alias("rows"), num_files)


def _fields_by_name(schemas: list[StructType]) -> dict[str, StructField]:
    """Merge the fields of all schemas by name, raising TypeError on conflicting types."""
    fields = {}
    for field in chain.from_iterable(schemas):
        existing_field = fields.setdefault(field.name, field)
        if existing_field.simpleString() != field.simpleString():
            raise TypeError(
                f"{field.simpleString()} clashes with {existing_field.simpleString()}"
            )
    return fields
