"""Forward messages unchanged to another topic or a pub/sub channel."""

from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import DataFrame, Row, SparkSession

from signalflow.sources.keyed_table import Batch
from signalflow.sources.topics import open_topic
from signalflow.streaming.publishers import Publisher, make_publisher_factory
from signalflow.streaming.runner import StreamSettings, run_stream


def relay_messages(
    spark: SparkSession, source: str, target: str, stream: StreamSettings
) -> None:
    """Copy every message from one topic to another without parsing or encoding its payload."""
    topic = open_topic(spark, target)
    topic.create()
    run_stream(
        open_topic(spark, source).subscribe(stream.batch_size), topic.append, stream
    )


def publish_channel(
    spark: SparkSession,
    source: str,
    channel: str,
    publisher_factory: Callable[[], Publisher],
    stream: StreamSettings,
) -> None:
    """Publish a topic's non-null payloads to a channel with at-least-once delivery.

    Each task creates its own publisher with `publisher_factory` and closes it after sending its
    partition, so nothing stays buffered between batches. Duplicates occur only after a failure.
    """

    def publish_partition(rows: Iterator[Row]) -> None:
        with closing(publisher_factory()) as publisher:
            for (payload,) in rows:
                publisher.publish(channel, payload)

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df.foreachPartition(publish_partition)

    messages = open_topic(spark, source).subscribe(stream.batch_size)
    run_stream(messages.select("payload").dropna(), publish_batch, stream)


def publish_to(
    spark: SparkSession, source: str, channel: str, target: str, stream: StreamSettings
) -> None:
    """Publish a topic's payloads to a channel at a Redis URL, or record them in a directory."""
    publish_channel(
        spark, source, channel, make_publisher_factory(spark, target), stream
    )
