"""Web server dashboard panels, computed from parsed or enriched requests and error events.

A visitor is a distinct `remote_ip`. Ranking ties are broken by value in ascending order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalflow.functions.sketches import distinct_sketch
from signalflow.operators.facets import Breakdown, rank_nested
from signalflow.operators.maps import geohash_grid
from signalflow.operators.search import discover
from signalflow.operators.timeseries import top_terms_over_time
from signalflow.plans.lineage import materialize
from signalflow.weblogs.agents import FACET_COLUMNS


def response_codes_over_time(
    requests: DataFrame, interval: timedelta = timedelta(hours=1), n: int = 5
) -> DataFrame:
    """Count requests for the top `n` response codes in each time bucket."""
    counts = top_terms_over_time(requests, F.col("ts"), interval, "response_code", n)
    return counts.withColumnsRenamed({"rank": "code_rank", "count": "requests"})


def error_levels_over_time(
    events: DataFrame, interval: timedelta = timedelta(hours=12), n: int = 5
) -> DataFrame:
    """Count errors for the top `n` severities in each time bucket."""
    errors = events.select("error_info.*")
    counts = top_terms_over_time(errors, F.col("logged_at"), interval, "severity", n)
    return counts.withColumnsRenamed({"rank": "severity_rank", "count": "errors"})


def recent_errors(events: DataFrame, n: int = 500) -> DataFrame:
    """Return the latest `n` errors by `logged_at`, with client, severity and component."""
    errors = events.select("event_id", "error_info.*", "message")
    return discover(errors, ["logged_at", "event_id"], n).select(
        "row_no", *errors.columns
    )


def recent_requests(requests: DataFrame, n: int = 500) -> DataFrame:
    """Return the latest `n` requests, with client, method, URL and response code."""
    projected = requests.select(
        "event_id", "ts", "remote_ip", "method", "url", "response_code"
    )
    return discover(projected, ["ts", "event_id"], n).select(
        "row_no", *projected.columns
    )


def top_url_statuses(
    requests: DataFrame, max_urls: int = 5, max_codes: int = 5
) -> DataFrame:
    """Return the most requested URLs and the most common response codes for each."""
    counts = requests.groupBy("url", "response_code").agg(
        F.count("*").alias("requests")
    )
    return rank_nested(
        counts, Breakdown("url", max_urls, "response_code", max_codes, "requests")
    ).select(
        "url",
        "response_code",
        F.col("parent_rank").alias("url_rank"),
        F.col("child_rank").alias("code_rank"),
        F.col("parent_total").alias("url_requests"),
        "requests",
    )


def visitor_breakdown(
    classified: DataFrame, max_families: int = 5, max_versions: int = 5
) -> DataFrame:
    """Return the top browser and OS families and their major versions by exact visitor count.

    A visitor can use several versions, so family totals are separate distinct counts rather than
    sums over versions. A family with no known version gets one row with null version columns.
    """
    family_keys = ["facet", "family_name"]
    stack_args = [
        arg
        for facet, columns in FACET_COLUMNS.items()
        for arg in (F.lit(facet), *columns)
    ]
    stacked = F.stack(F.lit(len(FACET_COLUMNS)), *stack_args).alias(
        *family_keys, "major"
    )
    counts = materialize(
        classified.select("remote_ip", stacked)
        .filter(F.col("family_name").isNotNull())
        .distinct()
        .groupingSets([family_keys, [*family_keys, "major"]], *family_keys, "major")
        .agg(
            F.count_distinct("remote_ip").alias("visitors"),
            F.grouping("major").alias("whole"),
        )
    )
    totals = counts.filter("whole = 1").select(
        *family_keys, F.col("visitors").alias("parent_total")
    )
    breakdown = Breakdown(
        "family_name", max_families, "major", max_versions, "visitors"
    )
    ranked = rank_nested(counts.filter("whole = 0"), breakdown, ["facet"], totals)
    has_version = F.col("major").isNotNull()
    return ranked.filter(has_version | (F.col("child_rank") == 1)).select(
        *family_keys,
        "major",
        F.col("parent_rank").alias("family_rank"),
        F.when(has_version, F.col("child_rank")).alias("major_rank"),
        F.col("parent_total").alias("family_visitors"),
        F.when(has_version, F.col("visitors")).alias("major_visitors"),
    )


def visitor_map(
    geolocated: DataFrame, precision: int = 3, exact: bool = False
) -> DataFrame:
    """Count geolocated requests and visitors per geohash; visitors are estimated unless `exact`."""
    estimate = F.hll_sketch_estimate(distinct_sketch("remote_ip"))
    visitors = F.count_distinct("remote_ip") if exact else estimate
    return geohash_grid(
        geolocated,
        F.col("lat"),
        F.col("lon"),
        precision,
        requests=F.count("*"),
        visitors=visitors,
    )
