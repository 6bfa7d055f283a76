"""Validate every named query against reference SQL or exact counts, on sample and empty tables."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from signalflow.bulk import sql as bulk
from signalflow.events import sql as events
from signalflow.flows import sql as flows
from signalflow.named_queries import QUERIES, run_query
from signalflow.posts import sql as posts
from signalflow.posts.messages import POST_COLUMNS, parse_messages
from signalflow.profiles import sql as profiles
from signalflow.weblogs import sql as weblogs
from tests.support import assert_matches_sql, sorted_rows, run_sql

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for module in (posts, weblogs, events, flows, profiles, bulk)
    for name in QUERIES
    if hasattr(module, name.upper())
}
EXACT_SQL_BY_APPROX_QUERY = {
    "approx_cardinality": flows.EXACT_CARDINALITY_BY_HOST,
    "approx_visitors_by_day": weblogs.EXACT_VISITORS_BY_DAY,
    "visitor_map": weblogs.EXACT_VISITOR_MAP,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected SQL comparisons concurrently, since each uses only one core."""

    def compare(name):
        assert_matches_sql(
            run_query(spark, name, data_dir), SQL_BY_QUERY[name], data_dir
        )

    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_queries = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in selected_queries}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", EXACT_SQL_BY_APPROX_QUERY)
def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, name):
    approx_rows = sorted_rows(run_query(spark, name, data_dir))
    for approx, exact in zip(
        approx_rows,
        sorted_rows(run_sql(EXACT_SQL_BY_APPROX_QUERY[name], data_dir)),
        strict=True,
    ):
        assert approx[:2] == exact[:2]
        assert approx[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_top_hashtags_includes_frequent_and_excludes_rare_tags(spark, data_dir):
    exact_counts = {
        row[0]: row[1] for row in sorted_rows(run_sql(posts.HASHTAG_COUNTS, data_dir))
    }
    total = sum(exact_counts.values())
    approx_rows = sorted_rows(run_query(spark, "approx_top_hashtags", data_dir))
    assert {tag for tag in exact_counts if exact_counts[tag] >= 0.005 * total} <= {
        row[0] for row in approx_rows
    }
    for tag, estimate, reported_total in approx_rows:
        assert reported_total == total
        assert exact_counts[tag] >= 0.003 * total
        assert abs(estimate - exact_counts[tag]) <= math.ceil(0.001 * total)


def test_encoded_messages_decode_to_enriched_posts(spark, data_dir):
    decoded_df = parse_messages(run_query(spark, "encode_messages", data_dir))
    assert_matches_sql(
        decoded_df.select("record_id", *POST_COLUMNS), posts.ENRICHED_POSTS, data_dir
    )
