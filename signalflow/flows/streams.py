"""Streaming jobs for flow records. Each resumes from its checkpoint without double counting."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.flows.dashboards import traffic_aggregates
from signalflow.flows.enrichment import enrich_all_columns
from signalflow.flows.labels import Dictionaries
from signalflow.flows.normalization import (
    select_common_fields,
    is_supported_version,
    normalize_flows,
)
from signalflow.functions.times import utc_date
from signalflow.operators.ip_ranges import RangeIndex
from signalflow.operators.rejects import (
    to_raw_json,
    to_reject_struct,
    first_reject_reason,
)
from signalflow.sources.catalog import SCHEMAS
from signalflow.sources.collection import INDEX_DAY, Collection
from signalflow.sources.keyed_table import Batch
from signalflow.sources.tables import read_table, stream_table
from signalflow.streaming.runner import StreamSettings, run_stream
from signalflow.streaming.totals import maintain_histogram


def enrich_flows(
    spark: SparkSession,
    source: str,
    flow_labels: str,
    ip_ranges: str,
    collection: str,
    quarantine: str,
    stream: StreamSettings,
) -> None:
    """Write enriched flows partitioned by arrival date, and quarantine unsupported versions."""
    dictionaries = Dictionaries.build(read_table(spark, flow_labels))
    range_index = RangeIndex.build(read_table(spark, ip_ranges))
    flow_sink = Collection(spark, collection, INDEX_DAY)
    reject_sink = Collection(spark, quarantine)
    # Partition by day before enrichment widens the rows, unless a lookup join may reshuffle them.
    pre_partition = (
        dictionaries.entries.fits_broadcast and range_index.pieces.fits_broadcast
    )
    # Rejects get a null day, so each task needs only one file for them.
    index_day = F.when(F.isnull("reject"), utc_date(F.col("received_at")))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        dated_df = batch_df.withColumn(INDEX_DAY, index_day)
        dated_df = flow_sink.gather(dated_df) if pre_partition else dated_df
        enriched_df = enrich_all_columns(dated_df, dictionaries, range_index)
        flow_sink.append_checked(enriched_df, batch.label, reject_sink, pre_partition)

    records_df = _read_flow_stream(spark, source, stream)
    reason = first_reject_reason({"unsupported_version": ~is_supported_version()})
    reject = to_reject_struct(
        "normalize", F.col("flow_id"), reason, to_raw_json(records_df.columns)
    )
    run_stream(
        select_common_fields(records_df.withColumn("reject", reject), "reject"),
        write_batch,
        stream,
    )


def keep_flow_traffic(
    spark: SparkSession,
    source: str,
    table: str,
    stream: StreamSettings,
    bucket: timedelta = timedelta(minutes=5),
    lateness: timedelta | None = None,
) -> None:
    """Maintain running byte, packet and flow totals per exporter and time bucket.

    Event time is the flow's end time, falling back to its arrival time.
    """
    flows_df = normalize_flows(_read_flow_stream(spark, source, stream)).select(
        F.coalesce("last_switched", "received_at").alias("ended_at"),
        "host",
        "bytes",
        "packets",
    )
    event_time = F.col("ended_at")
    maintain_histogram(
        flows_df,
        event_time,
        bucket,
        table,
        stream,
        ["host"],
        lateness,
        **traffic_aggregates()
    )


def _read_flow_stream(
    spark: SparkSession, source: str, stream: StreamSettings
) -> DataFrame:
    return stream_table(spark, source, SCHEMAS["flow_records"], stream.batch_size)
