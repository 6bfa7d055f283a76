"""Parquet tables with one row per key, supporting incremental upserts through merge-on-read."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalflow.operators.keyed import latest_by_key
from signalflow.sources.filesystem import Folder

MAX_PARTS = 16


class Batch(NamedTuple):
    """Identifies a micro-batch of a stream. Both fields are stable across replays."""

    stream: str
    number: int

    @property
    def label(self) -> str:
        return f"{self.stream}-{self.number}"


@dataclass(frozen=True)
class MergeRule:
    """Strategy for merging rows that share a key.

    `latest` keeps the row with the highest `order` values, breaking ties by the most recent
    write. `sum` and `max` aggregate each non-key column independently.
    """

    keys: Sequence[str]
    combine: Literal["latest", "sum", "max"] = "latest"
    order: Sequence[str] = ()

    def merge(self, parts: Sequence[DataFrame]) -> DataFrame:
        """Merge DataFrames, ordered oldest first, into one row per key."""
        columns = parts[0].columns
        indexed_parts = (
            part.withColumn("_part", F.lit(i)) for i, part in enumerate(parts)
        )
        union_df = reduce(DataFrame.unionByName, indexed_parts)
        if self.combine == "latest":
            return latest_by_key(union_df, self.keys, [*self.order, "_part"]).select(
                *columns
            )
        agg_func = {"sum": F.sum, "max": F.max}[self.combine]
        agg_exprs = [
            agg_func(name).alias(name) for name in columns if name not in self.keys
        ]
        return union_df.groupBy(*self.keys).agg(*agg_exprs).select(*columns)

    def match(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Perform a null-safe semi or anti join on the key columns."""
        keys_df = other_df.select(
            *(F.col(key).alias(f"_other_{key}") for key in self.keys)
        )
        conditions = [
            F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in self.keys
        ]
        return rows.join(keys_df, conditions, how)


@dataclass(frozen=True)
class _Version:
    """A manifest under `_versions`. `parts` maps directories to sizes in bytes, oldest first."""

    schema: dict
    rule: MergeRule
    parts: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


class KeyedTable:
    """A directory of immutable Parquet parts, with versioned manifests listing the active ones.

    Each write adds a part before committing the next manifest, so an interrupted run leaves the
    previous version readable. Write cost scales with the size of the change, not of the table.
    Parts are merged on read. Concurrent writers are not supported. Files are never deleted;
    `unused_parts` lists the paths that a retention job can remove.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._number = 0

    def exists(self) -> bool:
        return self._folder.exists(_version_file(1))

    @property
    def keys(self) -> list[str]:
        return list(self._current().rule.keys)

    def create(self, schema: StructType, rule: MergeRule, reset: bool = False) -> None:
        """Create an empty table if none exists. Replace an existing table only if `reset`."""
        if reset or not self.exists():
            self._catch_up()
            self._commit(_Version(schema.jsonValue(), rule))

    def create_from(
        self, rows: DataFrame, rule: MergeRule, reset: bool = False
    ) -> None:
        """Like `create`, but populate the table with `rows`, which must have unique keys."""
        if reset or not self.exists():
            self._catch_up()
            self._commit(_Version(rows.schema.jsonValue(), rule, self._write(rows)))

    def truncate(self) -> None:
        """Remove all rows, preserving the schema."""
        self._commit(replace(self._current(), parts={}))

    def has_applied(self, batch: Batch) -> bool:
        return batch.number <= self._current().last_batches.get(batch.stream, -1)

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Upsert rows by key and return the rows written. Other keys are unchanged.

        A batch that has already been applied is skipped.
        """
        version = self._current()
        if batch and self.has_applied(batch):
            return self._scan(version)
        part = self._write(version.rule.merge([self._fit(rows, version)]))
        last_batches = version.last_batches | (
            {batch.stream: batch.number} if batch else {}
        )
        next_version = replace(
            version, parts=version.parts | part, last_batches=last_batches
        )
        self._commit(self._compacted(next_version))
        return self._scan(version, *part)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Atomically replace the table contents and return the rows written."""
        version = self._current()
        part = self._write(version.rule.merge([self._fit(rows, version)]))
        self._commit(replace(version, parts=part))
        return self._scan(version, *part)

    def write_runs(
        self, rows: DataFrame, run_col: str, overwrite: bool = False
    ) -> None:
        """Backfill multiple runs, with one upsert or overwrite per date in `run_col`.

        A single Spark job writes one part per run; the runs are then committed in date order.
        """
        version = self._current()
        run_rule = replace(version.rule, keys=[*version.rule.keys, run_col])
        merged_df = run_rule.merge([self._fit(rows, version)]).withColumn(
            "run", F.col(run_col)
        )
        parent_dir = _new_part()
        merged_df.write.partitionBy("run").parquet(self._folder / parent_dir)
        for run_dir in self._folder.children(parent_dir):
            part = {
                f"{parent_dir}/{run_dir}": self._folder.size(f"{parent_dir}/{run_dir}")
            }
            parts = part if overwrite else version.parts | part
            version = self._compacted(replace(version, parts=parts))
            self._commit(version)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        version = self._current()
        return self._merged(version, list(version.parts))

    def unused_parts(self) -> list[str]:
        """List paths not referenced by the current version. Older snapshots may still read them."""
        referenced = {name.split("/")[0] for name in self._current().parts}
        return [
            self._folder / name
            for name in self._folder.children()
            if name not in referenced
        ]

    def _merged(self, version: _Version, part_names: list[str]) -> DataFrame:
        if len(part_names) <= 1:
            return self._scan(version, *part_names)
        base_df, *delta_dfs = (self._scan(version, name) for name in part_names)
        base_size, *delta_sizes = (version.parts[name] for name in part_names)
        if base_size < 10 * sum(delta_sizes):
            return version.rule.merge([base_df, *delta_dfs])
        # Most rows in a large base part are unchanged and can bypass the merge.
        rule = version.rule
        updates_df = reduce(DataFrame.unionByName, delta_dfs)
        merged_df = rule.merge(
            [rule.match(base_df, updates_df, "left_semi"), *delta_dfs]
        )
        return rule.match(base_df, updates_df, "left_anti").unionByName(merged_df)

    def _compacted(self, version: _Version) -> _Version:
        """If `MAX_PARTS` is exceeded, compact the newest parts, stopping at a much larger one."""
        if len(version.parts) <= MAX_PARTS:
            return version
        names = list(version.parts)
        sizes = list(version.parts.values())
        start = len(names) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_part = self._write(self._merged(version, names[start:]))
        return replace(version, parts=dict(zip(names[:start], sizes)) | compacted_part)

    def _scan(self, version: _Version, *part_names: str) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*(self._folder / name for name in part_names))

    def _fit(self, rows: DataFrame, version: _Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if dict(rows.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise TypeError(
                f"{self._folder.path} holds {schema.simpleString()}, "
                f"not {rows.schema.simpleString()}"
            )
        return rows.select(*schema.names)

    def _write(self, rows: DataFrame) -> dict[str, int]:
        part_name = _new_part()
        rows.write.parquet(self._folder / part_name)
        return {part_name: self._folder.size(part_name)}

    def _current(self) -> _Version:
        self._catch_up()
        if not self._number:
            raise FileNotFoundError(f"no keyed table at {self._folder.path}")
        manifest = json.loads(self._folder.read_text(_version_file(self._number)))
        return _Version(**{**manifest, "rule": MergeRule(**manifest["rule"])})

    def _catch_up(self) -> None:
        """Find the latest version by exponential search to avoid listing every manifest."""
        step = 1
        while step:
            if self._folder.exists(_version_file(self._number + step)):
                self._number += step
                step *= 2
            else:
                step //= 2

    def _commit(self, version: _Version) -> None:
        self._folder.create_text(
            _version_file(self._number + 1), json.dumps(asdict(version))
        )
        self._number += 1


def _version_file(number: int) -> str:
    return f"_versions/{number:012d}.json"


def _new_part() -> str:
    return f"part-{uuid.uuid4().hex}"
