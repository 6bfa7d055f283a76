"""Streaming jobs for posts. Each resumes from its checkpoint without data loss or duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.operators.rejects import filter_accepted, rejected
from signalflow.posts import files, stored
from signalflow.posts.messages import encode_payload, parse_messages, to_documents
from signalflow.posts.places import Gazetteer
from signalflow.sources.collection import INDEX_DAY, Collection
from signalflow.sources.keyed_table import Batch, KeyedTable, MergeRule
from signalflow.sources.tables import read_table
from signalflow.sources.topics import open_topic
from signalflow.streaming.runner import StreamSettings, cached, run_stream
from signalflow.streaming.totals import maintain_histogram

# Number of low offset bits for a message's position in its batch; the rest hold the batch number.
OFFSET_BITS = 40


def ingest_posts(
    spark: SparkSession,
    source: str,
    gazetteer: str,
    target: str,
    quarantine: str,
    stream: StreamSettings,
) -> None:
    """Publish incoming Latin-1 CSV files as JSON messages enriched with hashtags and a country.

    Offsets preserve record order, so the last record for an id becomes its latest message.
    """
    places = Gazetteer.build(read_table(spark, gazetteer))
    topic = open_topic(spark, target)
    topic.create()

    def ingest_batch(lines: DataFrame, batch: Batch) -> None:
        with cached(files.parse_raw_lines(lines)) as records:
            Collection(spark, quarantine).append(
                files.rejected_records(records), batch.label
            )
            messages = stored.enrich_posts(filter_accepted(records), places).select(
                (F.col("ordinal") + (batch.number << OFFSET_BITS)).alias("msg_offset"),
                F.current_timestamp().alias("ts"),
                encode_payload().alias("payload"),
            )
            topic.append(messages, batch)

    run_stream(
        files.stream_raw_lines(spark, source, stream.batch_size), ingest_batch, stream
    )


def store_messages(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    stream: StreamSettings,
    initial_posts: str | None = None,
    reset: bool = False,
) -> None:
    """Upsert messages into the keyed post table; the latest message per id replaces the whole row.

    The table is created if missing and seeded from `initial_posts` if given; `reset` recreates an
    existing table. Rows store their `msg_offset`, so a late message never overwrites a newer one.
    """
    messages = parse_messages(open_topic(spark, source).subscribe(stream.batch_size))
    posts = KeyedTable(spark, table)
    rule = MergeRule(["unit_id"], order=["msg_offset"])
    if initial_posts:
        initial = stored.with_tag_lists(read_table(spark, initial_posts))
        null_offset = F.lit(None).cast("bigint").alias("msg_offset")
        posts.create_from(
            initial.select(*stored.STORED_COLUMNS, null_offset), rule, reset
        )
    else:
        posts.create(stored.to_stored_posts(messages, "msg_offset").schema, rule, reset)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            rejects = rejected(batch_df, "store", F.col("msg_offset"), F.col("payload"))
            Collection(spark, quarantine).append(rejects, batch.label)
            posts.upsert(
                stored.to_stored_posts(filter_accepted(batch_df), "msg_offset"), batch
            )

    # Only rejected messages need their payload after parsing.
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    run_stream(messages.withColumn("payload", rejected_payload), upsert_batch, stream)


def index_messages(
    spark: SparkSession, source: str, collection: str, stream: StreamSettings
) -> None:
    """Append live messages as documents to a collection partitioned by day."""
    documents = to_documents(open_topic(spark, source).subscribe(stream.batch_size))
    target = Collection(spark, collection, INDEX_DAY)
    live_documents = documents.withColumn("feed", F.lit("live"))
    target.declare(live_documents.schema)
    run_stream(
        live_documents,
        lambda batch_df, batch: target.append(batch_df, batch.label),
        stream,
    )


def count_messages(
    spark: SparkSession,
    source: str,
    table: str,
    stream: StreamSettings,
    bucket: timedelta = timedelta(hours=1),
    lateness: timedelta | None = None,
) -> None:
    """Maintain a count of messages with a non-null payload, bucketed by producer timestamp."""
    messages = open_topic(spark, source).subscribe(stream.batch_size)
    event_times = messages.filter(F.col("payload").isNotNull()).select("ts")
    maintain_histogram(
        event_times,
        F.col("ts"),
        bucket,
        table,
        stream,
        lateness=lateness,
        messages=F.count("*"),
    )
