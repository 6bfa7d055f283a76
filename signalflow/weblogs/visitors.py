"""Mergeable sketches, one per day and load, for estimating visitors over any date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.functions.numbers import total
from signalflow.functions.sketches import estimate_distinct_count, distinct_sketch
from signalflow.functions.times import utc_date
from signalflow.sources.tables import read_table, upsert_results
from signalflow.weblogs.parsing import parse_access_logs


def daily_summaries(requests: DataFrame) -> DataFrame:
    """Compute the request count and a distinct-visitor HLL sketch for each `visit_day`."""
    return requests.groupBy(utc_date(F.col("ts")).alias("visit_day")).agg(
        F.count("*").alias("requests"), distinct_sketch("remote_ip").alias("sketch")
    )


def summarize_visitors(
    spark: SparkSession, source: str, table: str, label: str | None = None
) -> None:
    """Upsert a visitor summary for each day in the log events.

    Late-arriving logs add to the totals for their event dates. A summary is only overwritten by
    a load with the same `label`, which defaults to the source path.
    """
    summaries = daily_summaries(parse_access_logs(read_table(spark, source)))
    labelled = summaries.withColumn("load", F.lit(label or source))
    upsert_results(labelled, table, ["visit_day", "load"])


def visitors_between(
    spark: SparkSession, table: str, first: date, last: date
) -> DataFrame:
    """Count requests and estimate visitors over an inclusive date range from stored summaries."""
    summaries = read_table(spark, table).filter(F.col("visit_day").between(first, last))
    return summaries.agg(
        total("requests").alias("requests"),
        estimate_distinct_count("sketch").alias("visitors"),
    )


def visitors_by_day(summaries: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct visitors for each day that has requests."""
    day_offset = F.col("age")
    exploded = summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    daily_counts = exploded.groupBy(
        F.date_add("visit_day", day_offset).alias("visit_day")
    ).agg(
        F.sum(F.when(day_offset == 0, F.col("requests"))).alias("requests"),
        estimate_distinct_count(F.when(day_offset == 0, F.col("sketch"))).alias(
            "day_visitors"
        ),
        estimate_distinct_count("sketch").alias("week_visitors"),
    )
    return daily_counts.filter(F.col("requests").isNotNull())
