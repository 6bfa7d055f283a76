"""Tests for sketch-based distinct counts with nulls, empty strings, duplicates and high cardinality."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from signalflow.flows.dashboards import approx_cardinality
from signalflow.weblogs.dashboards import visitor_map
from signalflow.weblogs.visitors import daily_summaries, visitors_by_day
from tests.support import make_df, sorted_rows, utc


def test_cardinality_counts_empty_addresses_and_ordered_pairs(spark):
    rows = [
        ("x", "", "ab"),
        ("x", "a", "b"),
        ("x", "b", "a"),
        ("x", "a", "b"),
        ("x", "c", None),
    ]
    rows += [("y", "a", "b"), ("z", None, None)]
    flows = make_df(spark, "host string, src_addr string, dst_addr string", rows)
    assert sorted_rows(approx_cardinality(flows)) == [
        (None, 7, 4, 3, 3),
        ("x", 5, 4, 3, 3),
        ("y", 1, 1, 1, 1),
        ("z", 1, 0, 0, 0),
    ]


def test_high_cardinality_estimates_are_within_tolerance_without_double_counting(spark):
    cardinalities = {"host": 3, "src_addr": 100_000, "dst_addr": 70_001}
    flows = spark.range(600_000).withColumns(
        {name: F.hex(F.col("id") % n) for name, n in cardinalities.items()}
    )
    overall, *exporters = sorted_rows(approx_cardinality(flows))
    assert overall[1:] == pytest.approx((600_000, 100_000, 70_001, 600_000), rel=0.05)
    for exporter in exporters:
        assert exporter[1:] == pytest.approx(
            (200_000, 100_000, 70_001, 200_000), rel=0.05
        )


def test_visitor_map_excludes_invalid_coordinates(spark):
    points = [
        (0.0, 0.0),
        (1.0, 1.0),
        (90.0, 180.0),
        (91.0, 0.0),
        (None, 0.0),
        (float("nan"), 0.0),
    ]
    rows = [(visitor, *point) for visitor in "aab" for point in points]
    requests = make_df(spark, "remote_ip string, lat double, lon double", rows)
    assert sorted_rows(visitor_map(requests)) == [("s00", 6, 2), ("zzz", 3, 2)]


def test_weekly_visitor_window_spans_seven_calendar_days(spark):
    visits = [
        ("a", "01 00:00"),
        ("b", "01 23:59"),
        ("a", "07 12:00"),
        ("a", "07 12:00"),
    ]
    rows = [
        (visitor, utc(f"2024-03-{time}"))
        for visitor, time in [*visits, ("c", "08 00:00")]
    ]
    summaries = daily_summaries(make_df(spark, "remote_ip string, ts timestamp", rows))
    assert sorted_rows(visitors_by_day(summaries)) == [
        (date(2024, 3, 1), 2, 2, 2),
        (date(2024, 3, 7), 2, 1, 2),
        (date(2024, 3, 8), 1, 1, 2),
    ]
