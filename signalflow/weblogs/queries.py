"""Queries that run the web log job and dashboard panels on the tables in a data directory."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.operators.ip_ranges import RangeIndex
from signalflow.operators.schemas import union_sources
from signalflow.plans.lineage import scratch_folder
from signalflow.sources.catalog import load, table_path
from signalflow.sources.tables import read_table
from signalflow.streaming.runner import StreamSettings
from signalflow.weblogs import dashboards, enrichment, parsing, visitors
from signalflow.weblogs.agents import AgentRules
from signalflow.weblogs.panels import View, web_dashboard

VIEWS = {
    "long": View(
        datetime(2024, 2, 24, 6, 40, tzinfo=UTC),
        datetime(2024, 3, 8, 14, 10, tzinfo=UTC),
        timedelta(hours=3),
    ),
    "short": View(
        datetime(2024, 3, 3, 13, 55, tzinfo=UTC),
        datetime(2024, 3, 3, 14, 10, tzinfo=UTC),
        timedelta(seconds=30),
    ),
}


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request line into ten typed fields."""
    return parsing.parse_access_logs(load(spark, data_dir, "log_events"))


def classify_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, browser and operating system for each user agent."""
    requests = parse_access_logs(spark, data_dir).filter(F.col("agent").isNotNull())
    agent_counts = requests.groupBy("agent").agg(F.count("*").alias("requests"))
    return AgentRules.build(load(spark, data_dir, "agent_rules")).classify(agent_counts)


def enrich_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the entire log stream and return the resulting request collection."""
    out_dir = scratch_folder(spark, "requests")
    inputs = [
        table_path(data_dir, name)
        for name in ("log_events", "agent_rules", "ip_ranges")
    ]
    settings = StreamSettings(f"{out_dir}/checkpoint")
    enrichment.enrich_access_logs(
        spark, *inputs, f"{out_dir}/requests", f"{out_dir}/quarantine", settings
    )
    requests = read_table(spark, f"{out_dir}/requests")
    leading_columns = ["event_id", "ts", "index_day"]
    return requests.select(*leading_columns, *requests.drop(*leading_columns).columns)


def refresh_log_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store requests and errors, then compute the two-week and 15-minute dashboard views."""
    out_dir = scratch_folder(spark, "dashboard")
    inputs = [
        table_path(data_dir, name)
        for name in ("log_events", "agent_rules", "ip_ranges")
    ]
    requests_path = f"{out_dir}/requests"
    errors_path = f"{out_dir}/errors"
    settings = StreamSettings(f"{out_dir}/checkpoint")
    enrichment.enrich_access_logs(
        spark, *inputs, requests_path, f"{out_dir}/quarantine", settings, errors_path
    )
    views = {
        name: web_dashboard(spark, requests_path, errors_path, view)
        for name, view in VIEWS.items()
    }
    return union_sources(views, "view_name").select("view_name", *views["long"].columns)


def response_codes_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests for the top five response codes in each hour."""
    return dashboards.response_codes_over_time(parse_access_logs(spark, data_dir))


def error_levels_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors for the top five severities in each 12-hour bucket."""
    return dashboards.error_levels_over_time(load(spark, data_dir, "log_events"))


def recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 web server errors."""
    return dashboards.recent_errors(load(spark, data_dir, "log_events"))


def recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 requests."""
    return dashboards.recent_requests(parse_access_logs(spark, data_dir))


def top_url_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs and the top five response codes for each."""
    return dashboards.top_url_statuses(parse_access_logs(spark, data_dir))


def visitor_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five browser and OS families and their top five versions by visitor count."""
    rules = AgentRules.build(load(spark, data_dir, "agent_rules"))
    return dashboards.visitor_breakdown(
        rules.classify(parse_access_logs(spark, data_dir))
    )


def visitor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and estimate distinct visitors per three-character geohash."""
    ip_index = RangeIndex.build(load(spark, data_dir, "ip_ranges"))
    geolocated = enrichment.locate_requests(
        parse_access_logs(spark, data_dir), ip_index
    )
    return dashboards.visitor_map(geolocated)


def approx_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct visitors from stored daily summaries."""
    summary_path = scratch_folder(spark, "visitor-summaries")
    visitors.summarize_visitors(spark, table_path(data_dir, "log_events"), summary_path)
    return visitors.visitors_by_day(read_table(spark, summary_path))
