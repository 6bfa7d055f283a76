"""Run micro-batch streaming queries with checkpoint recovery and graceful shutdown."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signalflow.plans.lineage import scratch_scope
from signalflow.sources.keyed_table import Batch

_POLL_SECONDS = 0.2

BatchHandler = Callable[[DataFrame, Batch], object]


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    The job resumes from its `checkpoint` directory. Without `stop`, it processes all available
    data and exits. With `stop`, it triggers a batch every `interval_seconds` until the event is
    set, then drains the remaining data. `batch_size` limits the files or Kafka messages per
    batch; if unset, the source's default limit applies.
    """

    checkpoint: str
    batch_size: int | None = None
    interval_seconds: float = 5.0
    stop: Event | None = None


class StreamStopRequested(Exception):
    """Raised to stop a stream at a batch boundary so that no batch is partially processed."""


def run_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    settings: StreamSettings,
    output_mode: str = "append",
) -> None:
    """Call `handler` for each micro-batch and block until the stream terminates.

    After a failure, the last batch is replayed with the same rows and the same `Batch`.
    """

    def start_query(
        batch_handler: BatchHandler, **trigger: str | bool
    ) -> StreamingQuery:
        def process_batch(df: DataFrame, batch_id: int) -> None:
            query_id = df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope():
                batch_handler(df, Batch(query_id, batch_id))

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        return writer.trigger(**trigger).start(checkpointLocation=settings.checkpoint)

    if settings.stop:
        _run_until_stopped(start_query, handler, settings)
    start_query(handler, availableNow=True).awaitTermination()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while it is written to multiple sinks, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _run_until_stopped(
    start_query: Callable[..., StreamingQuery],
    handler: BatchHandler,
    settings: StreamSettings,
) -> None:
    stop_raised = Event()

    def handle_unless_stopped(df: DataFrame, batch: Batch) -> None:
        if settings.stop.is_set():
            stop_raised.set()
            raise StreamStopRequested
        handler(df, batch)

    interval = f"{round(settings.interval_seconds * 1000)} milliseconds"
    query = start_query(handle_unless_stopped, processingTime=interval)
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if settings.stop.is_set() and not query.status["isTriggerActive"]:
                break
    except StreamingQueryException:
        if not stop_raised.is_set():
            raise
    finally:
        query.stop()
