"""Test streaming jobs across multiple micro-batches, including restarts after a mid-batch failure."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from signalflow.flows.streams import enrich_flows, keep_flow_traffic
from signalflow.posts import live_totals, streams
from signalflow.posts.jobs import index_stored_posts
from signalflow.profiles.jobs import keep_profile_table, read_profile_table
from signalflow.session import session_setting
from signalflow.sources import tables
from signalflow.sources.collection import Collection
from signalflow.sources.keyed_table import KeyedTable
from signalflow.sources.tables import read_table
from signalflow.streaming import relay
from signalflow.streaming.runner import StreamSettings
from signalflow.weblogs.enrichment import enrich_access_logs
from tests.samples import (
    AGENT_RULES,
    PLACES,
    RANGES,
    RAW_HEADER,
    make_log_line,
    make_message,
    make_raw_record,
)
from tests.support import add_parquet_file, failing_once, sorted_rows, utc

NOON = utc("2024-03-01 12:00")


@pytest.fixture
def stream(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"), batch_size=1)


@pytest.fixture
def source(tmp_path):
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def crash_and_resume(job, sink_class, method_name, after=0):
    """Fail the job right after a successful write, then restart it to replay the micro-batch."""
    with failing_once(sink_class, method_name, after, completes=True):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            job()
    job()


def test_ingests_files_as_messages_and_stores_posts(
    spark, tmp_path, stream, target, quarantine
):
    input_dir = tmp_path / "files"
    posts_path = str(tmp_path / "posts")
    input_dir.mkdir()
    gazetteer_path = add_parquet_file(tmp_path / "gazetteer", "gazetteer", PLACES)

    def ingest():
        streams.ingest_posts(
            spark, str(input_dir), gazetteer_path, target, quarantine, stream
        )

    first_batch = [
        RAW_HEADER,
        make_raw_record("1", "old"),
        make_raw_record("1", "old"),
        "2,short",
    ]
    (input_dir / "z.csv").write_text("\n".join(first_batch), encoding="latin-1")
    crash_and_resume(ingest, Collection, "append", after=1)
    second_batch = [
        RAW_HEADER,
        make_raw_record("1", "newer"),
        make_raw_record("1", "#café", "4", "Lune"),
    ]
    (input_dir / "a.csv").write_text("\n".join(second_batch), encoding="latin-1")
    crash_and_resume(ingest, Collection, "append")

    published_posts = [
        json.loads(payload) for _, _, payload in sorted_rows(read_table(spark, target))
    ]
    assert [post["text"] for post in published_posts] == [
        "old",
        "old",
        "newer",
        "#café",
    ]
    assert all(len(post) == 8 for post in published_posts)
    rejected_df = read_table(spark, quarantine).select("reason", "raw")
    assert sorted_rows(rejected_df) == [("short_record", "2,short")]

    consumer_settings = StreamSettings(str(tmp_path / "consumer"))
    streams.store_messages(spark, target, posts_path, quarantine, consumer_settings)
    stored_rows = sorted_rows(read_table(spark, posts_path).drop("msg_offset"))
    assert stored_rows == [("1", "", "#café", ["café"], "4", "Lune", "Belmara")]


def test_upsert_keeps_highest_offset_regardless_of_arrival_order(
    spark, tmp_path, stream, source, target, quarantine
):
    initial_rows = [("1", "f", "stored", "[u'x']"), ("2", "m", "stays", None)]
    initial_path = add_parquet_file(tmp_path / "initial", "stored_posts", initial_rows)

    def store(reset=False):
        streams.store_messages(
            spark, source, target, quarantine, stream, initial_path, reset
        )
        return sorted_rows(
            read_table(spark, target)[["unit_id", "gender", "tweet_text", "hashtags"]]
        )

    add_parquet_file(
        source, "post_messages", [make_message(9, "1", text="last"), (10, NOON, "ping")]
    )
    add_parquet_file(
        source,
        "post_messages",
        [make_message(5, 1, text="late"), make_message(6, "3", text="new")],
    )
    crash_and_resume(store, KeyedTable, "upsert")
    add_parquet_file(source, "post_messages", [make_message(11, "3", hashtags=["y"])])
    assert store() == [
        ("1", None, "last", None),
        ("2", "m", "stays", []),
        ("3", None, None, ["y"]),
    ]
    assert sorted_rows(read_table(spark, quarantine)) == [
        ("store", "10", "not_object", "ping")
    ]
    assert store(reset=True) == [("1", "f", "stored", ["x"]), ("2", "m", "stays", [])]


@pytest.mark.parametrize("writes_before_crash", [False, True])
def test_replaced_posts_are_retracted_from_totals(
    spark, stream, source, target, writes_before_crash
):
    def make_post(offset, unit_id, tags, country, count):
        fields = {
            "hashtags": tags,
            "normalized_location": country,
            "tweet_count": count,
        }
        return make_message(offset, unit_id, **fields)

    def update_totals():
        live_totals.keep_totals(spark, source, target, stream)
        return {
            term: total
            for _, term, total in sorted_rows(live_totals.read_totals(spark, target))
        }

    add_parquet_file(
        source,
        "post_messages",
        [make_post(1, 1, ["a", "a"], "X", 5), make_post(5, 2, ["b"], "Y", 7)],
    )
    assert update_totals() == {"a": 2, "b": 1, "X": 5, "Y": 7}
    add_parquet_file(
        source,
        "post_messages",
        [make_post(6, 1, ["b", ""], "Z", 0), make_post(2, 2, ["old"], "W", 1)],
    )
    with failing_once(KeyedTable, "upsert", completes=writes_before_crash):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            update_totals()
    add_parquet_file(source, "post_messages", [make_post(7, 2, None, "Y", "n/a")])
    assert update_totals() == {"b": 1, "Y": None, "Z": 0}


def test_state_store_row_count_is_bounded(spark, stream, source, target):
    add_parquet_file(
        source,
        "post_messages",
        [make_message(n, n, hashtags=["a"]) for n in range(20_000)],
    )
    live_totals.keep_totals(spark, source, target, stream)
    assert sorted_rows(live_totals.read_totals(spark, target)) == [
        ("hashtag", "a", 20_000)
    ]
    assert spark.read.format("statestore").load(stream.checkpoint).count() <= 2**14


def test_posts_in_same_bucket_are_updated_independently(spark, stream, source, target):
    def send_posts(*posts):
        add_parquet_file(
            source,
            "post_messages",
            [make_message(*post, hashtags=[tag]) for *post, tag in posts],
        )

    def update_totals():
        with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
            live_totals.keep_totals(spark, source, target, stream, buckets=1)

    large_offset = 2**62
    send_posts(
        (large_offset, "1", "old"),
        (None, "2", "unordered"),
        (5, "é", "stays"),
        (4, "é", "older"),
    )
    send_posts(
        (large_offset + 1, "1", "new"),
        (None, "01", "other"),
        (0, "2", "new"),
        (3, "é", "late"),
    )
    send_posts((5, "é", "stays"))
    crash_and_resume(update_totals, KeyedTable, "upsert", after=1)
    totals_df = live_totals.read_totals(spark, target).drop("kind")
    assert sorted_rows(totals_df) == [("new", 2), ("other", 1), ("stays", 1)]
    with pytest.raises(ValueError, match="buckets=1, not 2"):
        live_totals.keep_totals(spark, source, target, stream, buckets=2)


def test_backlog_is_processed_in_byte_limited_batches(
    spark, tmp_path, monkeypatch, source, target
):
    monkeypatch.setattr(tables, "BATCH_BYTES", 1)
    for offset in range(3):
        add_parquet_file(source, "post_messages", [(offset, NOON, "a")])
    relay.relay_messages(
        spark, source, target, StreamSettings(str(tmp_path / "checkpoint"))
    )
    assert len(list((tmp_path / "target").glob("append_label=*"))) == 3


def test_relay_copies_each_payload_exactly_once(spark, stream, source, target):
    rows = [
        (offset, NOON, payload)
        for offset, payload in enumerate([None, "", "{", "{", '"x"'])
    ]
    for batch in (rows[:2], rows[2:4], rows[4:]):
        add_parquet_file(source, "post_messages", batch)
    crash_and_resume(
        lambda: relay.relay_messages(spark, source, target, stream),
        Collection,
        "append",
        after=1,
    )
    assert sorted_rows(read_table(spark, target)) == rows


@pytest.mark.parametrize("interval_seconds", [0.05, 3600])
def test_graceful_stop_flushes_without_duplicates(
    spark, tmp_path, stream, source, interval_seconds
):
    settings = replace(stream, stop=Event(), interval_seconds=interval_seconds)
    output_dir = tmp_path / "recorded"
    add_parquet_file(
        source, "post_messages", [(1, NOON, "a"), (2, NOON, None), (3, NOON, "")]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            relay.publish_to, spark, source, "news", str(output_dir), settings
        )
        while not (future.done() or any(output_dir.glob("*.parquet"))):
            time.sleep(0.05)
        for offset in (4, 5, 6):
            add_parquet_file(source, "post_messages", [(offset, NOON, "a")])
        settings.stop.set()
        future.result()
    assert sorted_rows(read_table(spark, str(output_dir))) == [
        ("news", ""),
        *[("news", "a")] * 4,
    ]


def test_live_and_polled_documents_are_partitioned_by_day(
    spark, tmp_path, stream, source, target
):
    add_parquet_file(
        source, "post_messages", [make_message(1, "", "2024-03-02"), (2, NOON, None)]
    )
    add_parquet_file(source, "post_messages", [(3, NOON, "[1]")])
    crash_and_resume(
        lambda: streams.index_messages(spark, source, target, stream),
        Collection,
        "append",
    )
    posts_path = add_parquet_file(
        tmp_path / "posts", "stored_posts", [("7", None, "polled")]
    )
    index_stored_posts(spark, posts_path, target, NOON)
    documents_df = read_table(spark, target).select(
        "index_day", "feed", "unit_id", "unparsed"
    )
    assert sorted_rows(documents_df) == [
        (date(2024, 3, 1), "live", None, "[1]"),
        (date(2024, 3, 1), "poll", "7", None),
        (date(2024, 3, 2), "live", "", None),
    ]
    assert len(list((tmp_path / "target").glob("index_day=*"))) == 2


@pytest.mark.parametrize(
    ("lateness", "first_hour"), [(None, 2), (timedelta(hours=1), 1)]
)
def test_late_messages_are_counted_unless_past_allowed_lateness(
    spark, stream, source, target, lateness, first_hour
):
    def update_counts():
        streams.count_messages(spark, source, target, stream, lateness=lateness)

    later = NOON + timedelta(days=2)
    add_parquet_file(
        source, "post_messages", [(1, NOON, "a"), (2, NOON, None), (3, later, "")]
    )
    crash_and_resume(update_counts, KeyedTable, "upsert")
    add_parquet_file(
        source,
        "post_messages",
        [(4, NOON + timedelta(minutes=59), "a"), (5, later, "a")],
    )
    update_counts()
    assert sorted_rows(read_table(spark, target)) == [(NOON, first_hour), (later, 2)]


def test_each_log_line_is_enriched_or_quarantined(
    spark, tmp_path, stream, source, target, quarantine
):
    rules_path = add_parquet_file(tmp_path / "rules", "agent_rules", AGENT_RULES)
    ranges_path = add_parquet_file(tmp_path / "ranges", "ip_ranges", RANGES)
    combined_line = make_log_line(rest='"GET / HTTP/1.1" 200 5 "-" "Lark/3"')
    late_line = make_log_line("host.example", "01/Mar/2024:23:00:00 -0500")
    for lines in ([combined_line, combined_line, "junk"], [None], [late_line]):
        add_parquet_file(
            source, "log_events", [(1, NOON, None, line) for line in lines]
        )

    def enrich():
        enrich_access_logs(
            spark, source, rules_path, ranges_path, target, quarantine, stream
        )

    crash_and_resume(enrich, Collection, "append_checked")
    assert sorted_rows(
        read_table(spark, target).select("index_day", "browser", "os_name", "city")
    ) == [
        (date(2024, 3, 2), None, None, None),
        *[(date(2024, 3, 7), "Lark", "Other", "Twin")] * 2,
    ]
    rejected_df = read_table(spark, quarantine).select("reason", "raw")
    assert sorted_rows(rejected_df) == [("no_match", None), ("no_match", "junk")]


def test_flows_are_stored_with_all_fields(
    spark, tmp_path, stream, source, target, quarantine
):
    labels_path = add_parquet_file(
        tmp_path / "labels", "flow_labels", [("protocol", 6, "TCP")]
    )
    ranges_path = add_parquet_file(tmp_path / "ranges", "ip_ranges", RANGES)
    flow = {
        "received_at": NOON,
        "ipv4_dst_addr": "192.0.2.9",
        "src_vlan": 4,
        "tcp_flags": 2,
    }
    for versions in ([5, 7], [9]):
        add_parquet_file(
            source,
            "flow_records",
            [{**flow, "flow_id": v, "version": v} for v in versions],
        )

    def enrich():
        enrich_flows(
            spark, source, labels_path, ranges_path, target, quarantine, stream
        )

    crash_and_resume(enrich, Collection, "append")
    flows_df = read_table(spark, target).select(
        "flow_id", "vlan", "dst_geo.asn", "tcp_flag_tags"
    )
    assert sorted_rows(flows_df) == [(5, None, 64500, ["SYN"]), (9, 4, 64500, ["SYN"])]
    ((_, key, reason, raw),) = sorted_rows(read_table(spark, quarantine))
    assert (key, reason, json.loads(raw)["version"]) == ("7", "unsupported_version", 7)


def test_flow_traffic_is_not_double_counted_on_replay(spark, stream, source, target):
    flow = {"host": "a", "received_at": NOON + timedelta(days=1), "out_bytes": 7}
    add_parquet_file(
        source, "flow_records", [{**flow, "version": 5}, {**flow, "version": 7}]
    )
    for _ in range(2):
        add_parquet_file(
            source, "flow_records", [{**flow, "version": 9, "last_switched": NOON}]
        )
    crash_and_resume(
        lambda: keep_flow_traffic(spark, source, target, stream),
        KeyedTable,
        "upsert",
        after=1,
    )
    totals = sorted_rows(read_table(spark, target))
    assert totals == [(NOON, "a", 14, 0, 2), (flow["received_at"], "a", 0, 0, 1)]


def test_tombstone_suppresses_late_arriving_older_writes(
    spark, tmp_path, stream, source, target
):
    initial_rows = [
        {"profile_id": key, "status": "old", "tier": "free"} for key in (1, 2, 3)
    ]
    profiles_path = add_parquet_file(
        tmp_path / "profiles", "user_profiles", initial_rows
    )
    later = NOON + timedelta(seconds=1)

    def merge_changes():
        keep_profile_table(spark, profiles_path, source, target, stream)

    deletes = [
        (1, 1, NOON, "delete"),
        (2, 2, NOON, "delete", "tier"),
        (3, 3, NOON, "delete"),
    ]
    add_parquet_file(source, "profile_changes", deletes)
    crash_and_resume(merge_changes, KeyedTable, "upsert")
    add_parquet_file(
        source, "profile_changes", [(4, 1, NOON, "set", "status", "hidden")]
    )
    add_parquet_file(
        source, "profile_changes", [(5, 3, later, "set", "tier", "trial", None, 60)]
    )
    merge_changes()
    rows_before_expiry = sorted_rows(
        read_profile_table(spark, target, later + timedelta(seconds=59))
    )
    rows_at_expiry = sorted_rows(
        read_profile_table(spark, target, later + timedelta(seconds=60))
    )
    assert rows_before_expiry == [(2, None, "old", None), (3, None, None, "trial")]
    assert rows_at_expiry == rows_before_expiry[:1]
