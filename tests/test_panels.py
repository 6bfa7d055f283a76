"""Test that panels and searches on stored collections match equivalent queries on raw tables."""

from datetime import date, timedelta
from functools import partial

import pytest

from signalflow.flows import panels as flow_panels
from signalflow.flows import sql as flow_sql
from signalflow.flows.streams import enrich_flows
from signalflow.posts.jobs import index_stored_posts, search_posts
from signalflow.posts.streams import index_messages
from signalflow.sources.catalog import load, table_path
from signalflow.sources.tables import read_table
from signalflow.streaming.runner import StreamSettings
from signalflow.weblogs import panels as web_panels
from signalflow.weblogs import sql as web_sql
from signalflow.weblogs.enrichment import enrich_access_logs
from tests.samples import make_message
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    physical_plan,
    sorted_rows,
    utc,
)


def run_job_and_get_output_path(job, spark, output_dir, data_dir, *input_tables):
    input_paths = [table_path(data_dir, name) for name in input_tables]
    job(
        spark,
        *input_paths,
        f"{output_dir}/rows",
        f"{output_dir}/rejects",
        StreamSettings(f"{output_dir}/state"),
    )
    return f"{output_dir}/rows"


def test_flow_panels(spark, tmp_path, sample_dir):
    input_tables = ["flow_records", "flow_labels", "ip_ranges"]
    flows_path = run_job_and_get_output_path(
        enrich_flows, spark, tmp_path, sample_dir, *input_tables
    )
    for panel, sql in (
        ("overview", flow_sql.TOP_TERMS),
        ("heat-map", flow_sql.FLOW_GEOHASH_GRID),
    ):
        assert_matches_sql(
            flow_panels.flow_panel(spark, flows_path, panel), sql, sample_dir
        )
    time_range = utc("2024-03-01"), utc("2024-03-02")
    results = {
        name: flow_panels.flow_panel(spark, flows_path, name, *time_range)
        for name in flow_panels.PANELS
    }
    assert not any(df.isEmpty() for df in results.values())
    assert "PartitionFilters: [isnotnull(index_day" in physical_plan(
        results["histogram"]
    )
    start = utc("2024-03-01 11:30")
    end = utc("2024-03-01 13:00")
    histogram_df = flow_panels.flow_panel(
        spark, flows_path, "histogram", start, end, timedelta(hours=1)
    )
    stored_df = read_table(spark, flows_path)
    in_range_df = stored_df.filter(
        (stored_df.received_at >= start) & (stored_df.received_at < end)
    )
    assert all(row[0].minute == row[0].second == 0 for row in sorted_rows(histogram_df))
    assert (
        sum(row[2] for row in sorted_rows(histogram_df))
        == in_range_df.dropna(subset="last_switched").count()
    )


def test_web_panels(spark, tmp_path, sample_dir):
    input_tables = ["log_events", "agent_rules", "ip_ranges"]
    errors_path = str(tmp_path / "errors")
    job = partial(enrich_access_logs, errors=errors_path)
    requests_path = run_job_and_get_output_path(
        job, spark, tmp_path, sample_dir, *input_tables
    )
    stored_dfs = (
        read_table(spark, path)
        for path in (requests_path, errors_path, f"{tmp_path}/rejects")
    )
    assert (
        sum(df.count() for df in stored_dfs)
        == load(spark, sample_dir, "log_events").count()
    )
    results = {
        name: web_panels.web_panel(
            spark, errors_path if "error" in name else requests_path, name
        )
        for name in web_panels.PANELS
    }
    assert not any(df.isEmpty() for df in results.values())
    assert_matches_sql(
        results["browsers-and-systems"], web_sql.VISITOR_BREAKDOWN, sample_dir
    )
    with pytest.raises(ValueError, match="top-urls"):
        web_panels.web_panel(spark, requests_path, "other")


def test_search_covers_streamed_and_stored_posts(spark, tmp_path):
    index_path = str(tmp_path / "index")
    messages = [
        make_message(1, "a", text="A #Storm", user_timezone=""),
        make_message(2, "b", text="storms"),
    ]
    source_path = add_parquet_file(tmp_path / "topic", "post_messages", messages)
    index_messages(
        spark, source_path, index_path, StreamSettings(str(tmp_path / "state"))
    )
    posts_path = add_parquet_file(
        tmp_path / "posts", "stored_posts", [("c", None, "storm again")]
    )
    index_stored_posts(spark, posts_path, index_path, utc("2024-03-09"))

    def get_matching_ids(**filters):
        matches_df = search_posts(spark, index_path, **filters).select("unit_id")
        return "".join(unit_id for (unit_id,) in sorted_rows(matches_df))

    assert get_matching_ids() == "abc"
    assert get_matching_ids(words="storm") == "ac"
    assert get_matching_ids(words="storm", first_day=date(2024, 3, 2)) == "c"
    assert get_matching_ids(ids=["b", "z"]) == "b"
    assert get_matching_ids(present=["user_timezone"]) == "a"
