"""Schema, enrichment, reconciliation and entity extraction for the keyed post table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from signalflow.functions import text
from signalflow.operators.rejects import filter_accepted, first_reject_reason
from signalflow.plans.lookups import Lookup
from signalflow.posts.places import Gazetteer

STORED_COLUMNS = [
    "unit_id",
    "gender",
    "tweet_text",
    "hashtags",
    "tweet_count",
    "tweet_location",
    "normalized_location",
]


def enrich_posts(posts: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Give raw posts their `hashtags` and `normalized_location`."""
    normalized = gazetteer.normalize_location(posts, "tweet_location")
    return normalized.withColumn("hashtags", text.hashtags(F.col("text")))


def to_stored_posts(posts: DataFrame, *extra_columns: str) -> DataFrame:
    """Project decoded or enriched posts onto the stored schema, which has no time zone column."""
    return posts.withColumnRenamed("text", "tweet_text").select(
        *STORED_COLUMNS, *extra_columns
    )


def tag_list(posts: DataFrame) -> Column:
    """Return `hashtags` as an array. Legacy tables store it as a string, like `[u'a', u'b']`."""
    is_string = isinstance(posts.schema["hashtags"].dataType, StringType)
    return text.printed_list(F.col("hashtags")) if is_string else F.col("hashtags")


def with_tag_lists(posts: DataFrame) -> DataFrame:
    """Normalize the `hashtags` column to an array using `tag_list`."""
    return posts.withColumn("hashtags", tag_list(posts))


def reconcile(latest_messages: DataFrame, posts: DataFrame) -> DataFrame:
    """Compare stored posts with the latest message per id. Messages must include `msg_offset`.

    `finding` is `missing` if a post was sent but not stored, `unsent` if it was stored but not
    sent, `stale` if any fields differ (listed in `differing`), and `current` otherwise. A null
    hashtag array is treated as empty.
    """
    fields = STORED_COLUMNS[1:]

    def pack_fields(df: DataFrame, alias: str, *extra_columns: str) -> DataFrame:
        normalized = df.withColumn("hashtags", text.empty_if_null(tag_list(df)))
        return normalized.select(
            "unit_id", *extra_columns, F.struct(*fields).alias(alias)
        )

    new, old = F.col("new"), F.col("old")
    joined = pack_fields(
        to_stored_posts(latest_messages, "msg_offset"), "new", "msg_offset"
    ).join(pack_fields(posts, "old"), "unit_id", "full")
    matched = new.isNotNull() & old.isNotNull()
    changed = (
        F.when(matched & ~new[name].eqNullSafe(old[name]), name) for name in fields
    )
    differing = F.array_compact(F.array(*changed))
    findings = {
        "missing": old.isNull(),
        "unsent": new.isNull(),
        "stale": F.size(differing) > 0,
    }
    finding = F.coalesce(first_reject_reason(findings), F.lit("current")).alias(
        "finding"
    )
    return joined.select("unit_id", finding, "msg_offset", differing.alias("differing"))


def check_texts(posts: DataFrame) -> DataFrame:
    """Add a reject `reason` column that flags posts with null text."""
    return posts.withColumn(
        "reason", first_reject_reason({"null_text": F.col("tweet_text").isNull()})
    )


def describe_posts(posts: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Extract comma-separated hashtags, mentions, URLs and places from posts with non-null text."""
    extractors = {
        "hashtags": text.hashtags,
        "mentions": text.mentions,
        "urls": text.urls,
    }
    columns = [
        F.array_join(fn(F.col("tweet_text")), ",").alias(n)
        for n, fn in extractors.items()
    ]
    entities = filter_accepted(check_texts(posts)).select(
        "unit_id", *columns, "tweet_location"
    )
    places = Lookup.stored(gazetteer.extract_places(posts, "tweet_location"))
    return places.join_onto(entities, ["tweet_location"]).drop("tweet_location")
