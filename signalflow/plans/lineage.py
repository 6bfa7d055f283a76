"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from signalflow.sources.filesystem import Folder

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to the system temp directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory under the shared directory.

    It is removed when the enclosing `scratch_scope` exits, or otherwise when the application ends.
    """
    root = Folder(spark, shared_folder(spark))
    name = f"signalflow-{purpose}"
    scope = _scope.get()
    return root / (
        scope.enter_context(root.staging(name)) if scope else root.temporary(name)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch directories on exit. Required for long-running streams."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    This truncates the lineage and gives downstream steps column pruning and accurate size stats.
    """
    return materialize_with_metrics(df)[0]


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect global aggregate metrics in the same pass."""
    return _write(df, scratch_folder(df.sparkSession, "step"), metrics)


class IterativeMaterializer:
    """Materializes successive DataFrames, such as loop iterations, keeping only the latest."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, scratch_folder(spark, "steps"))
        self._latest = ""

    def advance(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize like `materialize_with_metrics`, then delete the previous step's files."""
        name = self._folder.temporary("step")
        result = _write(df, self._folder / name, metrics)
        self._folder.discard(self._latest)
        self._latest = name
        return result


def _write(
    df: DataFrame, folder: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    exprs = [metric.alias(name) for name, metric in metrics.items()]
    (df.observe(observation, *exprs) if exprs else df).write.parquet(f"{folder}/rows")
    materialized = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    return materialized, observation.get if exprs else {}
