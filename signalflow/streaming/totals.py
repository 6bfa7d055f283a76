"""Streaming aggregates per time bucket, maintained incrementally in a keyed table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.operators.facets import aggregate
from signalflow.operators.timeseries import date_histogram
from signalflow.sources.keyed_table import KeyedTable, MergeRule
from signalflow.streaming.runner import StreamSettings, run_stream


def maintain_histogram(
    events: DataFrame,
    time: Column,
    interval: timedelta,
    table: str,
    stream: StreamSettings,
    split: Sequence[str] = (),
    lateness: timedelta | None = None,
    **sums: Column,
) -> None:
    """Update counts or sums, grouped by `bucket_start` and the `split` columns, after each batch.

    By default, each batch adds its totals to the table, so late rows are never dropped and the
    query is stateless. Setting `lateness` applies a watermark with that delay: a bucket is
    finalized once the watermark passes it, and rows that arrive afterwards are dropped.
    """
    keys = ["bucket_start", *split]
    target = KeyedTable(events.sparkSession, table)
    timestamped_df = events.withColumn("event_time", time)

    def build_histogram(df: DataFrame) -> DataFrame:
        return date_histogram(df, F.col("event_time"), interval, split, **sums)

    if lateness is None:
        target.create(build_histogram(timestamped_df).schema, MergeRule(keys, "sum"))
        run_stream(
            timestamped_df,
            lambda df, batch: target.upsert(build_histogram(df), batch),
            stream,
        )
        return
    watermarked_df = timestamped_df.withWatermark(
        "event_time", _to_interval_string(lateness)
    )
    windowed_df = aggregate(
        watermarked_df.groupBy(
            F.window("event_time", _to_interval_string(interval)), *split
        ),
        sums,
    )
    totals_df = windowed_df.select(
        F.col("window.start").alias("bucket_start"), *split, *sums
    )
    target.create(totals_df.schema, MergeRule(keys))
    # Replayed batches are idempotent. Skipping them would leave Spark's state store out of date.
    run_stream(totals_df, lambda df, batch: target.upsert(df), stream, "update")


def _to_interval_string(duration: timedelta) -> str:
    return f"{duration // timedelta.resolution} microseconds"
