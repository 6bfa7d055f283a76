"""Batch jobs over post files and the stored post table. Each can be rerun safely."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.operators.keyed import latest_by_key
from signalflow.operators.ranking import top_n
from signalflow.operators.rejects import (
    filter_accepted,
    to_raw_json,
    observe_counts,
    rejected,
)
from signalflow.operators.schemas import union_sources
from signalflow.operators.search import has_any_word
from signalflow.plans.lineage import materialize
from signalflow.posts import files, stored, totals
from signalflow.posts.messages import MEMBER_TYPES, current_posts, parse_messages
from signalflow.posts.places import Gazetteer
from signalflow.sources.collection import Collection
from signalflow.sources.tables import append_poll, read_table, upsert_results

PREVIEW_ROWS = 20


def store_top_hashtags(
    spark: SparkSession, source: str, table: str, top: int = totals.TOP_HASHTAGS
) -> None:
    """Print the most frequent hashtags of the stored posts and upsert them into a result table."""
    top_hashtags = totals.top_hashtags(read_table(spark, source), top)
    _preview(upsert_results(top_hashtags, table, ["hashtag"]), top)


def store_location_totals(spark: SparkSession, source: str, table: str) -> None:
    """Sum the authors' post counts per country, upsert all totals and print the largest."""
    location_totals = totals.location_totals(read_table(spark, source))
    _preview(upsert_results(location_totals, table, ["tweet_location"]), PREVIEW_ROWS)


def raw_location_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum post counts per location, including blank locations, directly from the cleaned files."""
    return totals.sum_post_counts(
        files.read_cleaned_posts(spark, source), "cleaned_location"
    )


def word_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count word occurrences in the `text` column of the TSV post files."""
    return totals.word_counts(files.read_tabbed_posts(spark, source), "text")


def describe_stored_posts(spark: SparkSession, table: str, gazetteer: str) -> DataFrame:
    """Extract hashtags, mentions, links and places from every stored post that has text."""
    places = Gazetteer.build(read_table(spark, gazetteer))
    return stored.describe_posts(read_table(spark, table), places)


def reconcile_posts(spark: SparkSession, messages: str, table: str) -> DataFrame:
    """Find posts that are missing or stale in the stored table, and print counts per finding."""
    expected = current_posts(read_table(spark, messages), *MEMBER_TYPES)
    findings = materialize(stored.reconcile(expected, read_table(spark, table)))
    _preview(findings.groupBy("finding").count(), PREVIEW_ROWS)
    return findings


def load_post_files(
    spark: SparkSession, source: str, quarantine: str, require_id: bool = False
) -> DataFrame:
    """Return valid posts from raw files and overwrite the quarantine table with the rejects.

    `ordinal` orders the posts across all files, with files sorted by name.
    """
    records = materialize(files.read_raw_posts(spark, source, require_id))
    _overwrite_rejects(files.rejected_records(records), quarantine)
    return filter_accepted(records).select(*files.POST_FIELDS.values(), "ordinal")


def posts_to_totals(
    spark: SparkSession, source: str, gazetteer: str, target: str
) -> None:
    """Run the pipeline end to end, from raw files through the keyed table to both result tables.

    Writes the `rejects`, `posts`, `hashtagcount` and `tweetcount` tables under `target`. Posts
    are deduplicated by id, keeping the last record in file and line order.
    """
    records = load_post_files(spark, source, f"{target}/rejects", require_id=True)
    enriched = stored.enrich_posts(
        records, Gazetteer.build(read_table(spark, gazetteer))
    )
    posts = stored.to_stored_posts(latest_by_key(enriched, ["unit_id"], ["ordinal"]))
    upsert_results(posts, f"{target}/posts", ["unit_id"])
    store_top_hashtags(spark, f"{target}/posts", f"{target}/hashtagcount")
    store_location_totals(spark, f"{target}/posts", f"{target}/tweetcount")


def read_result_tables(spark: SparkSession, target: str) -> DataFrame:
    """Union both result tables of `posts_to_totals` as `kind`, `term` and `total`."""
    tables = {"hashtag": f"{target}/hashtagcount", "location": f"{target}/tweetcount"}
    dfs = {
        kind: read_table(spark, path).toDF("term", "total")
        for kind, path in tables.items()
    }
    return union_sources(dfs, "kind").select("kind", "term", "total")


def write_reject_report(
    spark: SparkSession, archive: str, messages: str, posts: str, table: str
) -> dict[str, dict[str, int]]:
    """Overwrite `table` with every record, message and stored post that fails validation.

    Returns the `read`, `accepted` and `rejected` row counts for each stage.
    """
    stages = {
        "read": (files.parse_archived_posts, archive, "record_id", F.col("record")),
        "store": (parse_messages, messages, "msg_offset", F.col("payload")),
        "describe": (
            stored.check_texts,
            posts,
            "unit_id",
            to_raw_json(stored.STORED_COLUMNS),
        ),
    }
    rejects, observations = [], {}
    for stage, (validate, source, key, raw) in stages.items():
        validated_df, observations[stage] = observe_counts(
            validate(read_table(spark, source))
        )
        rejects.append(rejected(validated_df, stage, F.col(key), raw))
    _overwrite_rejects(materialize(reduce(DataFrame.union, rejects)), table)
    return {stage: observation.get for stage, observation in observations.items()}


def index_stored_posts(
    spark: SparkSession, table: str, collection: str, at: datetime
) -> None:
    """Append a timestamped snapshot of the stored posts to the live message collection."""
    posts = stored.with_tag_lists(read_table(spark, table))
    append_poll(posts.withColumn("feed", F.lit("poll")), collection, at)


def search_posts(
    spark: SparkSession,
    collection: str,
    words: str | None = None,
    ids: Sequence[str] = (),
    present: Sequence[str] = (),
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Search indexed posts by keyword (any of `words`), id, field presence and date range."""
    documents = Collection(spark, collection).read_days(first_day, last_day)
    if words:
        text_cols = [
            name for name in ("text", "tweet_text") if name in documents.columns
        ]
        documents = documents.filter(has_any_word(F.coalesce(*text_cols), words))
    if ids:
        documents = documents.filter(F.col("unit_id").isin(*ids))
    return documents.dropna(subset=list(present))


def _preview(results: DataFrame, n: int) -> None:
    term_col, total_col = results.columns
    top_n(results, n, [F.desc(total_col), term_col]).show(n, truncate=False)


def _overwrite_rejects(rejects: DataFrame, table: str) -> None:
    upsert_results(rejects, table, ["stage", "source_key"], overwrite=True)
