import ipaddress
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from signalflow.functions.addresses import with_address_keys
from signalflow.operators import facets, ranking, timeseries
from signalflow.operators.facets import Breakdown
from signalflow.operators.ip_ranges import RangeIndex
from signalflow.operators.json_fields import infer_fields
from signalflow.operators.ranking import SortKey
from signalflow.operators.search import discover, has_any_word, mark_listed
from signalflow.operators.sequences import running_totals, segment_logs
from tests.support import evaluate_column_function, make_df, sorted_rows, utc

TRAFFIC_SCHEMA = "site string, port int, bytes long"


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_per_group_with_small_and_large_limits(spark, n):
    df = spark.range(3000).withColumn("odd", F.col("id") % 2)
    top_df = ranking.top_n_per_group(df, ["odd"], n, [F.desc("id")], "place")
    expected = [
        (value, value % 2, 1500 - value // 2) for value in range(3000 - 2 * n, 3000)
    ]
    assert sorted_rows(top_df) == expected


def test_pagination_returns_each_row_exactly_once(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "B", None]), rng.choice([1, 2, None]), key)
        for key in range(30)
    ]
    df = make_df(spark, "status string, level int, id int", rows)
    sort_keys = [SortKey("status"), SortKey("level", descending=True), SortKey("id")]
    seen = []
    while page := ranking.ordered_page(
        df, sort_keys, 4, seen[-1] if seen else None
    ).collect():
        seen += [tuple(row[:3]) for row in sorted(page, key=lambda row: row.row_no)]
    assert seen == sorted(rows, key=lambda row: (row[0] or "~", -(row[1] or 0), row[2]))


def test_slices_deduplicate_rows_and_overlapping_ranges(spark):
    df = make_df(
        spark, "key int, at int", [(1, pos) for pos in (1, 2, 3, 3, 5, 7, 8)] + [(2, 5)]
    )
    sliced_df = ranking.slice_partitions(
        df, ["key"], ["at"], [(1, 3), (2, 4), (7, 7)], 3, True
    )
    assert sorted_rows(sliced_df) == [(1, 2, 3), (1, 3, 2), (1, 7, 1)]


def test_top_terms_break_ties_lexicographically_and_total_only_returned_terms(spark):
    df = make_df(
        spark,
        TRAFFIC_SCHEMA,
        [("a", 9, 5), ("b", 10, 5), (None, 7, 1), ("c", None, None)],
    )
    top_df = facets.top_terms(df, {"site": 1, "port": 2}, bytes=F.sum("bytes"))
    assert sorted_rows(facets.with_totals_row(top_df)) == [
        ("port", 0, None, 10),
        ("port", 1, "10", 5),
        ("port", 2, "9", 5),
        ("site", 0, None, 5),
        ("site", 1, "a", 5),
    ]


def test_cardinality_includes_column_with_only_nulls(spark):
    df = make_df(spark, TRAFFIC_SCHEMA, [("", None, 1), ("", None, 1), ("a", None, 1)])
    assert sorted_rows(facets.cardinality(df, ["site", "port"])) == [
        ("port", 0, 0),
        ("site", 2, 3),
    ]


def test_parent_term_without_children_still_occupies_a_rank(spark):
    traffic = [("a", None, 90), ("b", None, 50), ("b", 1, 2), ("b", 2, 3)]
    traffic += [("c", 1, 9), (None, 1, 99)]
    panels = {"ports": Breakdown("site", 2, "port", 1, "bytes")}
    nested_df = facets.nested_top_terms(make_df(spark, TRAFFIC_SCHEMA, traffic), panels)
    assert sorted_rows(nested_df) == [("ports", "b", "2", 2, 1, 55, 3)]


@pytest.mark.parametrize(("last_hour", "rates"), [(2, []), (5, [2.0, 0.0, 0.0])])
def test_rate_series_is_trimmed_gap_filled_and_non_negative(spark, last_hour, rates):
    hour = timedelta(hours=1)
    start = utc("2024-03-01")
    points = [
        (0, None, 1),
        (2, "a", 7200),
        (min(4, last_hour), "a", -5),
        (last_hour, None, 1),
    ]
    rows = [
        (start + offset * hour, site, byte_count) for offset, site, byte_count in points
    ]
    df = make_df(spark, "ts timestamp, site string, bytes long", rows)
    series_df = timeseries.rate_series(df, F.col("ts"), hour, ["site"], ["bytes"])
    expected = [
        (start + offset * hour, rate) for offset, rate in enumerate(rates, start=2)
    ]
    assert sorted_rows(series_df.select("bucket_start", "per_second")) == expected


def test_time_range_includes_start_and_excludes_end(spark):
    days = [utc(f"2024-03-0{day}") for day in (1, 2, 2, 3)]
    df = make_df(spark, "id int, ts timestamp", enumerate([*days, None]))
    latest_df = discover(df, ["ts", "id"], 10, start=days[1], end=days[3])
    assert sorted_rows(latest_df.select("row_no", "id")) == [(1, 2), (2, 1)]


def test_search_matches_whole_words_case_insensitively(spark):
    texts = ["#Storm!", "storms", "iced_coffee", "a COFFEE", None]
    matches = evaluate_column_function(
        spark, lambda text: has_any_word(text, "Coffee, storm"), texts
    )
    assert matches == [True, False, False, True, False]


def test_flags_ids_present_in_lookup_table(spark, either_join):
    df = make_df(spark, "id string", zip(["a", "a", "b", None]))
    flagged_df = mark_listed(df, make_df(spark, "id string", zip(["a", "z"])), "listed")
    assert sorted_rows(flagged_df) == [
        (None, False),
        ("a", True),
        ("a", True),
        ("b", False),
    ]


def test_fields_are_inferred_at_any_depth(spark):
    # The documents are synthetic, including the malformed ones at the end.
    documents = [
        '{"a": 1, "b": {"c": [[1.0, "x", "y"], {"d": true}], "e": null}}',
        '{"a": 1e3}',
    ]
    documents += [
        '{"a": 12345678901234567890123}',
        '{"a": NaN}',
        '{"a": 1} x',
        "[1]",
        "",
        None,
    ]
    assert sorted_rows(
        infer_fields(make_df(spark, "doc string", zip(documents)), "doc")
    ) == [
        ("a", "double", 1, True),
        ("a", "long", 2, True),
        ("b.c", "double", 1, True),
        ("b.c", "string", 1, True),
        ("b.c.d", "boolean", 1, False),
    ]


def test_running_totals_split_skewed_key_into_bounded_segments(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 200)
    log_df = spark.range(3000).withColumn("key", key)
    segment_sizes_df = (
        segment_logs(log_df, "key", ["id"], 100).long.groupBy("segment").count()
    )
    assert max(size for _, size in sorted_rows(segment_sizes_df)) <= 200
    expected_totals = {}
    for value, key, running_total in sorted_rows(
        running_totals(log_df, "key", ["id"], 100, so_far=F.col("id"))
    ):
        expected_totals[key] = expected_totals.get(key, 0) + value
        assert running_total == expected_totals[key]
    assert sum(expected_totals.values()) == sum(range(3000))


def test_range_index_matches_linear_search_for_overlapping_ranges(spark, either_join):
    rng, ranges, addresses = random.Random(4), [], set()
    families = [(ipaddress.IPv4Address, 32, 2**31), (ipaddress.IPv6Address, 128, 2**64)]
    for family, bits, centre in families:
        for width in [*range(14), *range(14), 24, bits - 2, 63, 64, 65]:
            size = rng.randrange(2 ** min(width, bits - 2)) + 1
            first = max(centre + rng.randrange(-2 * size, size), 1)
            ranges.append((family(first), family(first + size - 1)))
            addresses |= {
                family(first + offset) for offset in (-1, 0, size // 2, size - 1, size)
            }
    ranges.sort(
        key=lambda bounds: (int(bounds[1]) - int(bounds[0])) * rng.random() ** 8
    )
    rows = [
        (range_id, str(first), str(last))
        for range_id, (first, last) in enumerate(ranges)
    ]
    rows += [
        (-1, "255.0.0.0", "0.0.0.0"),
        (-2, "0.0.0.0", "ffff::"),
        (-3, "", "255.255.255.255"),
    ]
    index = RangeIndex.build(make_df(spark, "ip_ranges", rows))
    keyed_df = with_address_keys(
        make_df(spark, "addr string", zip(map(str, addresses))), key="addr"
    )
    result_df = index.locate(keyed_df, F.col("key"), "geo").select(
        "addr", "geo.range_id"
    )

    def find_range_id(address):
        same_family = (
            (n, bounds)
            for n, bounds in enumerate(ranges)
            if bounds[0].version == address.version
        )
        return next(
            (n for n, (first, last) in same_family if first <= address <= last), None
        )

    assert sorted_rows(result_df) == sorted(
        (str(address), find_range_id(address)) for address in addresses
    )


def test_range_can_cover_entire_address_family(spark):
    rows = [(1, "0.0.0.0", "255.255.255.255"), (2, "::", ":".join(["ffff"] * 8))]
    index = RangeIndex.build(make_df(spark, "ip_ranges", rows))
    cases = {
        "0.0.0.0": 1,
        "255.255.255.255": 1,
        "::": 2,
        "FFFF::1": 2,
        "x": None,
        None: None,
    }
    keyed_df = with_address_keys(make_df(spark, "addr string", zip(cases)), key="addr")
    result_df = index.locate(keyed_df, F.col("key"), "geo").select(
        "addr", "geo.range_id"
    )
    assert dict(sorted_rows(result_df)) == cases
