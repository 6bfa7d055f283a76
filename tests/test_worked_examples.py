"""Check reports on a small synthetic dataset against hand-calculated results."""

import pytest

from signalflow.named_queries import run_query
from signalflow.sources.catalog import table_path
from tests.samples import RANGES, make_log_line
from tests.support import add_parquet_file, sorted_rows, utc


def timestamp_at(time):
    return utc(f"2024-03-08 {time}")


def make_request_event(event_id, time, status_code):
    line = make_log_line(
        time=f"08/Mar/2024:{time}:00 +0000", rest=f'"GET / HTTP/1.1" {status_code} 5'
    )
    return {"event_id": event_id, "message": line}


def make_error_event(event_id, time, severity):
    return {
        "event_id": event_id,
        "error_info": {"logged_at": timestamp_at(time), "severity": severity},
    }


def make_profile(profile_id, status, followers):
    themes = [("theme", "light"), ("theme", "dark")]
    common_fields = {
        "topics": ["music"],
        "settings": themes,
        "address": {"city": "Twin"},
    }
    return {
        "profile_id": profile_id,
        "status": status,
        "followers": followers,
        **common_fields,
    }


def make_flow(time, src_addr, dst_addr, dst_port, in_bytes):
    endpoints = {
        "ipv4_src_addr": src_addr,
        "ipv4_dst_addr": dst_addr,
        "l4_dst_port": dst_port,
    }
    timestamps = dict.fromkeys(["received_at", "last_switched"], timestamp_at(time))
    return {
        "version": 5,
        "host": "edge",
        "in_bytes": in_bytes,
        **endpoints,
        **timestamps,
    }


TABLES = {
    "stored_posts": [
        ("1", "f", "x", "[u'a', u'a', u'b']", " 17 ", "Twin", "Arvenia"),
        ("2", "f", None, "['a']", "1.5", None, "Belmara"),
        ("3", None, "z", "None", None, None, "Belmara"),
    ],
    "log_events": [
        *(
            make_request_event(1, "09:05", 404),
            make_request_event(2, "09:59", 200),
            make_request_event(3, "09:59", 404),
        ),
        *(
            make_request_event(4, "10:00", 200),
            make_error_event(5, "11:59", "warn"),
            make_error_event(6, "00:00", "crit"),
        ),
        make_error_event(7, "12:00", "warn"),
    ],
    "user_profiles": [
        make_profile(1, "active", 21),
        make_profile(2, "idle", 20),
        make_profile(3, "closed", 99),
    ],
    "profile_changes": [
        (1, 1, timestamp_at("23:59"), "set", "status", "new", None, 90),
        (2, 1, timestamp_at("23:00"), "set", "status", "older"),
        (3, 2, timestamp_at("23:00"), "set", "tier", "trial", None, 60),
        (4, 2, timestamp_at("23:00"), "delete"),
        *[(5, 3, timestamp_at("01:00"), "increment", "views", None, 5)] * 2,
        (6, 3, timestamp_at("01:00"), "increment", "views", None, -2),
    ],
    "flow_records": [
        make_flow("00:00", "a", "x", 80, 1),
        make_flow("02:00", "a", "y", 80, 3600),
        make_flow("02:00:00.900", "a", "y", 22, 3600),
        make_flow("04:00", "b", "x", 80, 1),
    ],
    "flow_labels": [],
    "ip_ranges": RANGES,
}

EXPECTED = {
    "scan_table": [
        ("1", "f", "x", ["a", "a", "b"], 17, "Twin", "Arvenia"),
        ("2", "f", None, ["a"], None, None, "Belmara"),
        ("3", None, "z", [], None, None, "Belmara"),
    ],
    "count_rows": [
        ("all", None, 3),
        ("gender", None, 1),
        ("gender", "f", 2),
        ("limited", None, 3),
        ("normalized_location", "Arvenia", 1),
        ("normalized_location", "Belmara", 2),
    ],
    "hashtag_counts": [("a", 3, 2, 2), ("b", 1, 1, 1)],
    "hashtags_by_country": [
        ("Arvenia", "a", 1, 2, 2 / 3),
        ("Arvenia", "b", 2, 1, 1 / 3),
        ("Belmara", "a", 1, 1, 1.0),
    ],
    "response_codes_over_time": [
        (timestamp_at("09:00"), 200, 2, 1),
        (timestamp_at("09:00"), 404, 1, 2),
        (timestamp_at("10:00"), 200, 1, 1),
    ],
    "error_levels_over_time": [
        (timestamp_at("00:00"), "crit", 1, 1),
        (timestamp_at("00:00"), "warn", 2, 1),
        (timestamp_at("12:00"), "warn", 1, 1),
    ],
    "recent_requests": [
        (1, 4, timestamp_at("10:00"), "192.0.2.1", "GET", "/", 200),
        (2, 3, timestamp_at("09:59"), "192.0.2.1", "GET", "/", 404),
        (3, 2, timestamp_at("09:59"), "192.0.2.1", "GET", "/", 200),
        (4, 1, timestamp_at("09:05"), "192.0.2.1", "GET", "/", 404),
    ],
    "select_rows": [(1, None, 21, "Twin", "dark")],
    "distinct_keys": [(1, "status"), (2, None), (2, "tier"), (3, "views")],
    "merge_updates": [
        (1, None, None, "new", timestamp_at("23:59"), None, None),
        (2, None, None, "idle", None, "trial", timestamp_at("23:00")),
        (3, None, None, "closed", None, None, None),
    ],
    "apply_deletes": [
        (1, "status", "new", timestamp_at("23:59")),
        (3, "status", "closed", None),
    ],
    "expire_cells": [(1, "status", "new", 30)],
    "fold_counters": [(3, "views", 3, 2)],
    "top_sources_by_peers": [("a", 1, 2, 2, 3), ("b", 2, 1, 1, 1)],
    "flow_histogram": [
        (timestamp_at("00:00"), "Netflow v5", 1),
        (timestamp_at("02:00"), "Netflow v5", 2),
        (timestamp_at("04:00"), "Netflow v5", 1),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory, spark):
    data_dir = str(tmp_path_factory.mktemp("examples"))
    for name, rows in TABLES.items():
        add_parquet_file(table_path(data_dir, name), name, rows)
    return data_dir


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, example_dir, name):
    assert sorted_rows(run_query(spark, name, example_dir)) == EXPECTED[name]


def test_rate_series_fills_gaps_and_excludes_boundary_buckets(spark, example_dir):
    rates_df = run_query(spark, "rate_series_by_field", example_dir)
    exporter_rates_df = rates_df.filter("facet = 'host' AND metric = 'bytes'")[
        "bucket_start", "per_second"
    ]
    assert sorted_rows(exporter_rates_df) == [
        (timestamp_at("02:00"), 2.0),
        (timestamp_at("03:00"), 0.0),
    ]
