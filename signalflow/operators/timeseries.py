"""Histograms and rates over time buckets."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.functions.numbers import total
from signalflow.functions.times import floor_time
from signalflow.operators.facets import aggregate, stack_facets
from signalflow.operators.ranking import top_n_per_group
from signalflow.plans.lineage import materialize_with_metrics

# Rate charts drop the first two buckets and the last one because they are incomplete.
TRIMMED_AT_START = 2
TRIMMED_AT_END = 1


def date_histogram(
    df: DataFrame,
    time: Column,
    interval: timedelta,
    split: Sequence[str] = (),
    **metrics: Column
) -> DataFrame:
    """Aggregate metrics by `bucket_start` and the `split` columns, omitting empty buckets."""
    buckets = df.filter(time.isNotNull()).groupBy(
        floor_time(time, interval).alias("bucket_start"), *split
    )
    return aggregate(buckets, metrics)


def top_terms_over_time(
    df: DataFrame, time: Column, interval: timedelta, field: str, n: int
) -> DataFrame:
    """Return the `n` most frequent non-null `field` values per bucket, with `rank` and `count`."""
    rows = df.filter(F.col(field).isNotNull())
    counts = date_histogram(rows, time, interval, [field], count=F.count("*"))
    ranked = top_n_per_group(
        counts, ["bucket_start"], n, [F.desc("count"), field], "rank"
    )
    return ranked.select("bucket_start", field, "rank", "count")


def rate_series(
    df: DataFrame,
    time: Column,
    interval: timedelta,
    fields: Sequence[str],
    metric_cols: Sequence[str],
    n: int = 10,
) -> DataFrame:
    """Compute per-second rates over time for the top `n` terms of each field and metric.

    Returns `facet`, `metric`, `term`, `bucket_start` and `per_second`. All series share one
    gap-filled time grid; empty buckets and negative sums become 0. `df` is scanned twice so that
    only the top terms, not the long tail, are aggregated by time bucket.
    """
    stacked = stack_facets(df, fields)
    sums = {name: total(name) for name in metric_cols}
    micros = F.unix_micros(floor_time(time, interval))
    bounds = {"first": F.min(micros), "last": F.max(micros)}
    totals, time_range = materialize_with_metrics(
        aggregate(stacked.groupBy("facet", "term"), sums | bounds),
        first=F.min("first"),
        last=F.max("last"),
    )
    series_keys = ["facet", "metric", "term"]
    unpivoted = totals.filter(F.col("term").isNotNull()).unpivot(
        ["facet", "term"], list(metric_cols), "metric", "amount"
    )
    top_terms = top_n_per_group(
        unpivoted, ["facet", "metric"], n, [F.desc("amount"), "term"], "rank"
    )
    # Safe to broadcast: there are at most `n` terms per field and metric.
    filtered = stacked.join(F.broadcast(top_terms), ["facet", "term"], "left_semi")
    points = date_histogram(
        filtered, time, interval, ["facet", "term"], **sums
    ).unpivot(["facet", "term", "bucket_start"], list(metric_cols), "metric", "amount")
    grid = _time_grid(
        time_range["first"], time_range["last"], interval // timedelta.resolution
    )
    time_spine = top_terms.select(*series_keys, F.explode(grid).alias("bucket_start"))
    per_second = F.greatest("amount", F.lit(0)) / interval.total_seconds()
    filled = time_spine.join(points, time_spine.columns, "left")
    return filled.select(*time_spine.columns, per_second.alias("per_second"))


def _time_grid(first: int | None, last: int | None, step: int) -> Column:
    start = F.lit(first).cast("bigint") + TRIMMED_AT_START * step
    stop = F.lit(last).cast("bigint") - TRIMMED_AT_END * step
    micros = F.when(start <= stop, F.sequence(start, stop, F.lit(step).cast("bigint")))
    return F.transform(micros, lambda value: F.timestamp_micros(value))
