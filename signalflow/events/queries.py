"""Queries that apply rules and transformations to the log events in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.events import conditions, custom_code, fields
from signalflow.events.conditions import field_contains, holds, nand, is_present, xor
from signalflow.functions.text import empty_if_null
from signalflow.functions.times import parse_time
from signalflow.operators.search import match_all
from signalflow.plans.lineage import scratch_folder
from signalflow.sources.catalog import load
from signalflow.sources.tables import read_table

SERVER_ERROR = '" 5[0-9]{2} '


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's `shipper.sent_at` string into a timestamp."""
    events = load(spark, data_dir, "log_events").select("event_id", "shipper.sent_at")
    return events.withColumn("ts", parse_time(F.col("sent_at")))


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate seven alerting rules and return the ones each event matches."""
    message = F.col("message")
    hostname = F.col("shipper.hostname")
    rules = {
        "foreign": ~holds(F.col("log_type") == "access")
        & holds(F.col("host_meta.env") == "prod"),
        "middle_hosts": holds((hostname >= "web-10") & (hostname < "web-20")),
        "server_error": holds(message.rlike(SERVER_ERROR)),
        "no_request": ~holds(message.contains("HTTP/"))
        & ~field_contains("audit", "tags"),
        "trial": field_contains("canary", "tags")
        | holds(F.col("input_meta.env").isin("stage", "")),
        "either": xor(is_present("error_info"), field_contains("debug", "tags")),
        "not_both": nand(
            is_present("shipper.hostname"), is_present("shipper.file_path")
        ),
    }
    events = load(spark, data_dir, "log_events")
    return match_all(events, rules, "rule_name").select("event_id", "rule_name")


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each event to exactly one output and read back the results."""
    branches = {
        "debug": field_contains("debug", "tags"),
        "errors": holds(F.col("log_type") == "error") | is_present("error_info"),
        "alerts": holds(F.col("message").rlike(SERVER_ERROR)),
        "access": holds(F.col("log_type") == "access"),
    }
    routed = conditions.route_events(
        load(spark, data_dir, "log_events"), branches, "other"
    )
    target = scratch_folder(spark, "routes")
    conditions.write_routes(routed, target, label="all")
    return read_table(spark, target).select("event_id", "route", "message")


def mutate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare events for archiving by renaming, casting and overwriting fields."""
    return (
        load(spark, data_dir, "log_events")
        .transform(fields.rename_field, "shipper.hostname", "host")
        .transform(fields.convert_field, "shipper.byte_offset", "bigint")
        .transform(fields.set_field, "host_meta.env", F.lit("archive"))
        .select("event_id", "shipper", "host_meta")
    )


def decorate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a default log type, append values to the host metadata and drop the rack field."""
    return (
        load(spark, data_dir, "log_events")
        .transform(fields.set_default, "log_type", F.lit("access"))
        .transform(fields.add_value, "host_meta.env", F.lit("indexed"))
        .transform(fields.add_value, "host_meta.roles", F.lit("web"))
        .transform(fields.add_value, "host_meta.site.rack", F.lit("r0"))
        .transform(fields.remove_field, "host_meta.site.rack")
        .select("event_id", "log_type", "host_meta.*")
    )


def tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag error events for audit and return the tags of all events."""
    tagged = fields.tag_events(
        load(spark, data_dir, "log_events"),
        when=F.col("log_type") == "error",
        add=["problem", "audit", "tmp"],
        remove=["debug", "tmp"],
    )
    return tagged.select("event_id", "tags")


def format_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an origin, a headline and a daily index name for each event."""
    templates = {
        "origin": "%{[shipper][hostname]}:%{[shipper][file_path]}",
        "headline": "%{log_type} #%{event_id} (%{tags})",
        "index_name": "logs-%{+yyyy.MM.dd}",
    }
    events = load(spark, data_dir, "log_events")
    cols = {
        name: fields.render_template(events, template)
        for name, template in templates.items()
    }
    return events.withColumns(cols).select("event_id", *cols)


def merge_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each event's host and input metadata, combining shared fields into arrays."""
    events = load(spark, data_dir, "log_events")
    merged = fields.merge_records(events, "host_meta", "input_meta")
    roles = fields.merge_records(
        events, "host_meta.roles", "input_meta.roles", keep_repeats=True
    )
    return events.withColumns({"meta": merged, "roles_with_repeats": roles}).select(
        "event_id", "meta.env", "meta.roles", "roles_with_repeats", "meta.site.*"
    )


def map_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each error message to a pattern so that similar errors can be grouped."""
    events = load(spark, data_dir, "log_events")
    mapped = custom_code.map_events(
        events, _message_pattern, log_type="error", target="shape"
    )
    return mapped.select("event_id", "log_type", "shape")


def flat_map_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each non-debug event, followed by one copy per host role."""
    schema = "event_id bigint, copy_no int, role_name string, message string"
    return custom_code.flat_map_events(
        load(spark, data_dir, "log_events"), _copy_per_role, schema
    )


def _message_pattern(events: DataFrame) -> Column:
    return F.regexp_replace(
        F.substring_index(events["message"], "\n", 1), "[0-9]+", "0"
    )


def _copy_per_role(events: DataFrame) -> Column:
    roles = F.array_prepend(
        empty_if_null(events["host_meta.roles"]), F.lit(None).cast("string")
    )
    copies = F.transform(
        roles,
        lambda role, index: F.struct(
            events["event_id"], index, role, events["message"]
        ),
    )
    return F.when(~field_contains("debug", "tags"), copies)
