"""Counts of hashtags, mentions and words, and post counts summed by location.

Terms are matched exactly, duplicates within a post are counted, and ties are broken by term in
ascending order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalflow.functions.numbers import parse_integer
from signalflow.functions.sketches import frequent_values
from signalflow.functions.text import has_content, mentions, tokens
from signalflow.functions.times import utc_date
from signalflow.operators.ranking import top_n, top_n_per_group
from signalflow.plans.lineage import materialize
from signalflow.plans.lookups import Lookup
from signalflow.plans.projection import compute_once
from signalflow.posts.stored import tag_list

TOP_HASHTAGS = 20

# Maximum number of a post's tags for which a single row generates pairs.
PAIR_BLOCK_SIZE = 64


def explode_tags(posts: DataFrame) -> DataFrame:
    """Explode posts into one row per non-empty tag, in a `hashtag` column."""
    return posts.withColumn("hashtag", F.explode(tag_list(posts))).filter(
        F.col("hashtag") != ""
    )


def top_hashtags(posts: DataFrame, n: int = TOP_HASHTAGS) -> DataFrame:
    """Return the `n` most frequent tags as `hashtag` and `count`."""
    return top_n(
        explode_tags(posts).groupBy("hashtag").count(), n, [F.desc("count"), "hashtag"]
    )


def approx_top_hashtags(
    posts: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find every tag with at least `min_share` of `all_occurrences`, using constant memory.

    Each `estimate` is accurate to within `max_error` of all occurrences, so tags up to twice that
    margin below the threshold may be included. Each task shuffles one small sketch instead of its
    tags.
    """
    summary = explode_tags(posts).agg(
        frequent_values(F.col("hashtag"), min_share, max_error).alias("leaders"),
        F.count("*").alias("all_occurrences"),
    )
    candidates = summary.select(
        F.inline("leaders").alias("hashtag", "estimate"), "all_occurrences"
    )
    return candidates.filter(
        F.col("estimate") >= (min_share - max_error) * F.col("all_occurrences")
    )


def daily_top_hashtags(posts: DataFrame, n: int = TOP_HASHTAGS) -> DataFrame:
    """Return the `n` most frequent tags per `run_day`, the UTC date of `ts`."""
    counts = (
        explode_tags(posts)
        .groupBy("hashtag", utc_date(F.col("ts")).alias("run_day"))
        .count()
    )
    ranked = top_n_per_group(
        counts, ["run_day"], n, [F.desc("count"), "hashtag"], "rank"
    )
    return ranked.select("hashtag", "count", "run_day")


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Return each tag's `count` and the number of `posts` and `countries` it appears in."""
    country = F.when(
        has_content(F.col("normalized_location")), F.col("normalized_location")
    )
    return (
        _count_terms(
            posts.withColumn("country", country), tag_list(posts), "hashtag", "country"
        )
        .groupBy("hashtag")
        .agg(
            F.sum("count").alias("count"),
            F.sum("posts").alias("posts"),
            F.count("country").alias("countries"),
        )
    )


def hashtags_by_country(posts: DataFrame, n: int = TOP_HASHTAGS) -> DataFrame:
    """Return each country's `n` most frequent tags and their share of its tag occurrences."""
    country = F.col("normalized_location")
    tags = explode_tags(posts.filter(has_content(country)))
    counts = materialize(tags.groupBy(country.alias("country"), "hashtag").count())
    totals = counts.groupBy("country").agg(F.sum("count").alias("all_tags"))
    ranked = top_n_per_group(
        counts, ["country"], n, [F.desc("count"), "hashtag"], "tag_rank"
    )
    share = (F.col("count") / F.col("all_tags")).alias("tag_share")
    return ranked.join(totals, "country").select(
        "country", "hashtag", "tag_rank", "count", share
    )


def trending_hashtags(posts: DataFrame, n: int = TOP_HASHTAGS) -> DataFrame:
    """Return the `n` tags with the largest day-over-day count increase per UTC date of `ts`."""
    day = utc_date(F.col("ts")).alias("post_day")
    counts = explode_tags(posts).groupBy(day, "hashtag").count()
    # Aggregation leaves one row per tag and day, so popular tags do not skew the window.
    prev_day = (
        Window.partitionBy("hashtag")
        .orderBy(F.unix_date("post_day"))
        .rangeBetween(-1, -1)
    )
    trending = (
        counts.withColumn(
            "previous_count", F.coalesce(F.sum("count").over(prev_day), F.lit(0))
        )
        .withColumn("rise", F.col("count") - F.col("previous_count"))
        .filter(F.col("rise") > 0)
    )
    ranked = top_n_per_group(
        trending, ["post_day"], n, [F.desc("rise"), "hashtag"], "tag_rank"
    )
    return ranked.select(
        "post_day", "hashtag", "tag_rank", "count", "previous_count", "rise"
    )


def hashtag_pairs(posts: DataFrame, block_size: int = PAIR_BLOCK_SIZE) -> DataFrame:
    """For each co-occurring pair `tag_a` < `tag_b`, count the posts with both tags and with each.

    Avoids a self-join on posts. Identical tag arrays are aggregated before pairs are generated,
    and long arrays are split into blocks that the same shuffle distributes across tasks.
    """
    distinct_tags = F.sort_array(
        F.array_except(tag_list(posts), F.array(F.lit(""), F.lit(None)))
    )
    tag_sets = compute_once(posts, "tags", distinct_tags).select("tags")
    num_tags, start = F.size("tags"), F.col("start")
    suffixes = (
        tag_sets.filter(num_tags > 1)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), num_tags - 1, F.lit(block_size)))
        )
        .groupBy(F.slice("tags", start, num_tags).alias("tags"))
        .count()
    )
    pairs = materialize(
        suffixes.select(
            "*", F.posexplode(F.slice("tags", 1, block_size)).alias("start", "tag_a")
        )
        .withColumn("tag_b", F.explode(F.slice("tags", start + 2, num_tags)))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("posts"))
    )
    counts = Lookup.stored(
        tag_sets.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    )
    for side in "ab":
        pairs = counts.renamed(f"tag_{side}", f"posts_{side}").join_onto(
            pairs, [f"tag_{side}"]
        )
    return pairs.select("tag_a", "tag_b", "posts", "posts_a", "posts_b")


def top_mentions(posts: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` most mentioned users, with their `count` and number of `posts`."""
    counts = _count_terms(posts, mentions(F.col("tweet_text")), "mention")
    return top_n(counts, n, [F.desc("count"), "mention"])


def word_counts(posts: DataFrame, column: str) -> DataFrame:
    """Return the `count` of each `word` in a text column, preserving case and punctuation."""
    words = posts.select(F.explode(tokens(F.col(column))).alias("word"))
    return words.groupBy("word").count().select("count", "word")


def sum_post_counts(posts: DataFrame, location_column: str) -> DataFrame:
    """Sum the authors' post counts, grouped by `location_column`.

    The sum is null if no count is numeric or if it overflows a 64-bit integer.
    """
    decimal_sum = F.sum(parse_integer(F.col("tweet_count")).cast("decimal(38,0)"))
    by_location = posts.groupBy(F.col(location_column).alias("tweet_location"))
    return by_location.agg(decimal_sum.try_cast("bigint").alias("tweet_count"))


def location_totals(posts: DataFrame) -> DataFrame:
    """Compute `sum_post_counts` per country, excluding posts with a blank country."""
    posts_with_country = posts.filter(has_content(F.col("normalized_location")))
    return sum_post_counts(posts_with_country, "normalized_location")


def _count_terms(
    posts: DataFrame, terms: Column, alias: str, *group_by: str
) -> DataFrame:
    """Count occurrences and posts per term without shuffling by post.

    Each post's term array is concatenated with its distinct terms: the first part gives the
    occurrence count and the second the post count.
    """
    combined = F.concat("_terms", F.array_distinct("_terms"))
    exploded = posts.withColumn("_terms", terms).select(
        *group_by,
        F.size("_terms").alias("_size"),
        F.posexplode(combined).alias("_place", alias),
    )
    is_occurrence = F.col("_place") < F.col("_size")
    return (
        exploded.filter(F.col(alias) != "")
        .groupBy(alias, *group_by)
        .agg(
            F.count_if(is_occurrence).alias("count"),
            F.count_if(~is_occurrence).alias("posts"),
        )
    )
