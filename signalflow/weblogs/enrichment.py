"""Parse raw web logs, enrich requests with browser, OS and geolocation, and store them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.functions.addresses import with_address_keys
from signalflow.functions.times import utc_date
from signalflow.operators.ip_ranges import RangeIndex
from signalflow.operators.rejects import to_reject_struct
from signalflow.sources.catalog import SCHEMAS
from signalflow.sources.collection import INDEX_DAY, Collection
from signalflow.sources.keyed_table import Batch
from signalflow.sources.tables import read_table, stream_table
from signalflow.streaming.runner import StreamSettings, run_stream
from signalflow.weblogs.agents import AgentRules
from signalflow.weblogs.parsing import REQUEST_FIELDS, validate_lines

GEO_FIELDS = ["country", "city", "lat", "lon"]


def locate_requests(requests: DataFrame, ip_index: RangeIndex) -> DataFrame:
    """Add `GEO_FIELDS` by looking up `remote_ip`; hostnames and unmatched addresses get nulls."""
    geolocated = ip_index.locate(
        with_address_keys(requests, _ip="remote_ip"), F.col("_ip"), "_geo"
    )
    return geolocated.select(
        *requests.columns, *(f"_geo.{name}" for name in GEO_FIELDS)
    )


def enrich_requests(
    requests: DataFrame, rules: AgentRules, ip_index: RangeIndex
) -> DataFrame:
    """Add browser, OS, geolocation and partition date to parsed requests, and drop `agent`."""
    enriched = locate_requests(rules.classify(requests).drop("agent"), ip_index)
    return enriched.withColumn(INDEX_DAY, utc_date(F.col("ts")))


def server_errors(events: DataFrame) -> DataFrame:
    """Select error events for storage, using the UTC date of `logged_at` as the partition date."""
    partition_date = utc_date(F.col("error_info.logged_at")).alias(INDEX_DAY)
    return events.select("event_id", "error_info", "message", partition_date).dropna(
        subset=INDEX_DAY
    )


def enrich_access_logs(
    spark: SparkSession,
    source: str,
    agent_rules: str,
    ip_ranges: str,
    collection: str,
    quarantine: str,
    stream: StreamSettings,
    errors: str | None = None,
) -> None:
    """Write enriched requests from a log stream to daily partitions and quarantine other events.

    If an `errors` collection is given, server errors are written there instead of quarantined.
    """
    rules = AgentRules.build(read_table(spark, agent_rules))
    ip_index = RangeIndex.build(read_table(spark, ip_ranges))
    request_sink = Collection(spark, collection, INDEX_DAY)
    quarantine_sink = Collection(spark, quarantine)
    error_sink = Collection(spark, errors, INDEX_DAY) if errors else None
    reject = to_reject_struct(
        "parse", F.col("event_id"), F.col("reason"), F.col("message")
    )

    def parse_and_enrich(events: DataFrame) -> DataFrame:
        validated = validate_lines(events)
        if error_sink:
            validated = validated.filter(
                F.isnull("reason") | F.isnull("error_info.logged_at")
            )
        parsed = validated.select("event_id", *REQUEST_FIELDS, reject.alias("reject"))
        return enrich_requests(parsed, rules, ip_index)

    def write_batch(events: DataFrame, batch: Batch) -> None:
        if error_sink:
            error_sink.append(server_errors(events), batch.label)
        request_sink.append_checked(
            parse_and_enrich(events), batch.label, quarantine_sink
        )

    log_stream = stream_table(spark, source, SCHEMAS["log_events"], stream.batch_size)
    log_stream = log_stream.select("event_id", "message", "error_info")
    empty_df = spark.createDataFrame([], log_stream.schema).limit(0)
    request_sink.declare(parse_and_enrich(empty_df).drop("reject").schema)
    if error_sink:
        error_sink.declare(server_errors(empty_df).schema)
    run_stream(log_stream, write_batch, stream)
