"""Entry points that run the post jobs and reports against the tables in a data directory.

Jobs that write output use a new scratch directory, and their results are read back from it.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.functions import text
from signalflow.operators import facets, json_fields, search
from signalflow.operators.rejects import filter_accepted
from signalflow.operators.schemas import conform, union_sources
from signalflow.plans.lineage import materialize, scratch_folder
from signalflow.posts import (
    country_model,
    files,
    jobs,
    live_totals,
    messages,
    place_recognition,
    stored,
    streams,
    totals,
)
from signalflow.posts.places import Gazetteer
from signalflow.sources.catalog import load, table_path
from signalflow.sources.keyed_table import KeyedTable, MergeRule
from signalflow.sources.tables import poll_table, read_polls, read_table
from signalflow.streaming import publishers, relay
from signalflow.streaming.runner import StreamSettings

POLL_TIME = datetime(2024, 3, 9, tzinfo=UTC)
SEARCH_START = datetime(2024, 3, 1, tzinfo=UTC)
MAX_TEXT_BYTES = 64
COUNT_LIMIT = 10_000


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hashtags from the text of each raw post."""
    tags = text.hashtags(F.col("text"))
    return _raw_posts(spark, data_dir).select("record_id", tags.alias("hashtags"))


def normalize_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw post's free-text location to a country."""
    posts = _raw_posts(spark, data_dir).select("record_id", "tweet_location")
    return _gazetteer(spark, data_dir).normalize_location(posts, "tweet_location")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw post as a JSON message, for replaying an archive into a topic."""
    posts = _raw_posts(spark, data_dir).drop("record")
    enriched = stored.enrich_posts(posts, _gazetteer(spark, data_dir))
    return enriched.select("record_id", messages.encode_payload().alias("payload"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid post messages into typed columns."""
    return messages.decode_messages(load(spark, data_dir, "post_messages"))


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the message log to the latest valid message per post."""
    return messages.compact_log(load(spark, data_dir, "post_messages"))


def infer_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types present in the message payloads."""
    return json_fields.infer_fields(load(spark, data_dir, "post_messages"), "payload")


def merge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the values of each field across a post's messages, in offset order."""
    valid = filter_accepted(
        messages.parse_messages(load(spark, data_dir, "post_messages"))
    )
    merged = json_fields.merge_documents(valid, "unit_id", "msg_offset", "payload")
    return merged.filter(F.col("field_path") != messages.ID_MEMBER)


def reconcile_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored posts against the latest message for each post."""
    inputs = table_path(data_dir, "post_messages"), table_path(data_dir, "stored_posts")
    return jobs.reconcile_posts(spark, *inputs)


def discover_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recent messages from the first week of March 2024."""
    columns = ["msg_offset", "ts", "unit_id", "text", "normalized_location"]
    posts = decode_messages(spark, data_dir).select(*columns)
    time_range = SEARCH_START, SEARCH_START + timedelta(days=7)
    return search.discover(posts, ["ts", "msg_offset"], 500, *time_range).select(
        "row_no", *columns
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six saved searches over the messages in a single pass and return the hits."""
    documents = decode_messages(spark, data_dir).select(
        "msg_offset",
        "unit_id",
        search.has_any_word(F.col("text"), "coffee storm").alias("words"),
        F.col("ts")
        .between(SEARCH_START, SEARCH_START + timedelta(days=2))
        .alias("range"),
        F.col("user_timezone").isNotNull().alias("exists"),
    )
    ids = load(spark, data_dir, "stored_posts").select("unit_id")
    searches = {name: F.col(name) for name in ("ids", "words", "range", "exists")}
    searches["combined"] = searches["words"] & searches["range"] & searches["exists"]
    searches["all"] = F.lit(True)
    hits = search.match_all(
        search.mark_listed(documents, ids, "ids"), searches, "search_name"
    )
    return hits.select("search_name", "msg_offset", "unit_id")


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 fastest-rising hashtags among the current posts."""
    message_log = load(spark, data_dir, "post_messages")
    return totals.trending_hashtags(
        messages.current_posts(message_log, "ts", "hashtags")
    )


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily top hashtags in upsert and replace modes and return both results."""
    runs = materialize(totals.daily_top_hashtags(decode_messages(spark, data_dir)))
    out = scratch_folder(spark, "daily-runs")
    results = {}
    for mode in ("upsert", "replace"):
        table = KeyedTable(spark, f"{out}/{mode}")
        table.create(runs.schema, MergeRule(["hashtag"]))
        table.write_runs(runs, "run_day", overwrite=mode == "replace")
        results[mode] = table.read()
    return union_sources(results, "write_mode").select("write_mode", *runs.columns)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the all-string post table, converting tags to arrays and counts to numbers or null."""
    schema = """
        unit_id string, gender string, tweet_text string, hashtags array<string>,
        tweet_count bigint, tweet_location string, country string
    """
    posts = stored.with_tag_lists(load(spark, data_dir, "stored_posts"))
    return conform(posts, schema, {"country": "normalized_location"})


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored posts overall, up to a limit, by gender and by country."""
    posts = load(spark, data_dir, "stored_posts")
    overall = posts.agg(
        F.count("*").alias("all"),
        F.least(F.count("*"), F.lit(COUNT_LIMIT)).alias("limited"),
    ).unpivot([], ["all", "limited"], "facet", "n_rows")
    facet_counts = facets.count_by(posts, ["gender", "normalized_location"])
    counts = facet_counts.unionByName(overall, allowMissingColumns=True)
    return counts.withColumnRenamed("facet", "counted_by")


def parse_stored_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stringified tag lists into arrays, alongside the tokens from a plain comma split."""
    raw_tags = F.col("hashtags")
    return load(spark, data_dir, "stored_posts").select(
        "unit_id",
        text.printed_list(raw_tags).alias("tags"),
        text.printed_list_tokens(raw_tags).alias("old_tokens"),
    )


def truncate_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate post text to at most 64 bytes."""
    full_text = F.col("tweet_text")
    posts = load(spark, data_dir, "stored_posts")
    truncated = posts.withColumn(
        "short_text", text.truncate_bytes(full_text, MAX_TEXT_BYTES)
    )
    return truncated.select(
        "unit_id",
        "short_text",
        F.octet_length("short_text").alias("n_bytes"),
        (F.octet_length(full_text) > MAX_TEXT_BYTES).alias("was_cut"),
    )


def extract_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the countries, regions and cities from each distinct stored location."""
    posts = load(spark, data_dir, "stored_posts")
    return _gazetteer(spark, data_dir).extract_places(posts, "tweet_location")


def describe_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hashtags, mentions, URLs and places from each stored post."""
    inputs = table_path(data_dir, "stored_posts"), table_path(data_dir, "gazetteer")
    return jobs.describe_stored_posts(spark, *inputs)


def recognize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct stored location's place and country, even if misspelt or unlisted."""
    inputs = table_path(data_dir, "stored_posts"), table_path(data_dir, "gazetteer")
    return place_recognition.recognize_place_names(spark, *inputs)


def resolve_written_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each free-text location to a place and country, tolerating typos."""
    tables = ("written_locations", "stored_posts", "gazetteer")
    return place_recognition.resolve_locations(
        spark, *(table_path(data_dir, t) for t in tables)
    )


def infer_post_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stored post's country from its text."""
    return country_model.infer_post_country(spark, table_path(data_dir, "stored_posts"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences, posts and countries for each stored hashtag."""
    return totals.hashtag_counts(load(spark, data_dir, "stored_posts"))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which hashtags make up at least 0.5% of all occurrences, using fixed memory."""
    return totals.approx_top_hashtags(load(spark, data_dir, "stored_posts"))


def hashtags_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent hashtags per country."""
    return totals.hashtags_by_country(load(spark, data_dir, "stored_posts"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in which each pair of hashtags co-occurs."""
    return totals.hashtag_pairs(load(spark, data_dir, "stored_posts"))


def top_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most mentioned users."""
    return totals.top_mentions(load(spark, data_dir, "stored_posts"))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top hashtags job on the stored posts and return its result table."""
    table = scratch_folder(spark, "hashtagcount")
    jobs.store_top_hashtags(spark, table_path(data_dir, "stored_posts"), table)
    return read_table(spark, table)


def location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the location totals job on the stored posts and return its result table."""
    table = scratch_folder(spark, "tweetcount")
    jobs.store_location_totals(spark, table_path(data_dir, "stored_posts"), table)
    return read_table(spark, table)


def snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll both result tables three times, a minute apart, and return the dashboard collections."""
    out = scratch_folder(spark, "snapshots")
    collections = {}
    writers = {
        "hashtagcount": jobs.store_top_hashtags,
        "tweetcount": jobs.store_location_totals,
    }
    for name, writer in writers.items():
        table = f"{out}/tables/{name}"
        collection = f"{out}/collections/{name}"
        writer(spark, table_path(data_dir, "stored_posts"), table)
        for minute in range(3):
            poll_table(spark, table, collection, POLL_TIME + timedelta(minutes=minute))
        polls = read_polls(spark, collection).drop("index_day")
        collections[name] = polls.toDF("term", "total", "polled_at", "is_latest")
    snapshots = union_sources(collections, "collection_name")
    return snapshots.select(
        "collection_name", "polled_at", "term", "total", "is_latest"
    )


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each record rejected by the post jobs, with its stage and reason."""
    table = scratch_folder(spark, "rejects")
    inputs = [
        table_path(data_dir, n) for n in ("post_files", "post_messages", "stored_posts")
    ]
    print(jobs.write_reject_report(spark, *inputs, table))
    return read_table(spark, table).drop("raw")


def store_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all messages into a keyed table seeded with the stored posts and return its rows."""
    out = scratch_folder(spark, "store")
    streams.store_messages(
        spark,
        table_path(data_dir, "post_messages"),
        f"{out}/posts",
        f"{out}/quarantine",
        StreamSettings(f"{out}/checkpoint"),
        initial_posts=table_path(data_dir, "stored_posts"),
    )
    return read_table(spark, f"{out}/posts").select(*stored.STORED_COLUMNS)


def relay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay all messages to a second topic and return its contents."""
    out = scratch_folder(spark, "relay")
    source = table_path(data_dir, "post_messages")
    relay.relay_messages(
        spark, source, f"{out}/topic", StreamSettings(f"{out}/checkpoint")
    )
    return read_table(spark, f"{out}/topic").select("msg_offset", "payload")


def publish_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to the `tweet` channel via a recording publisher and count deliveries per payload."""
    out = scratch_folder(spark, "channel")
    source = table_path(data_dir, "post_messages")
    settings = StreamSettings(scratch_folder(spark, "checkpoint"))
    relay.publish_channel(
        spark, source, "tweet", publishers.make_publisher_factory(spark, out), settings
    )
    deliveries = spark.read.schema(publishers.DELIVERY_SCHEMA).parquet(out)
    return deliveries.groupBy("channel", "payload").agg(
        F.count("*").alias("deliveries")
    )


def index_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all live messages and return the document collection."""
    return read_table(spark, _index_live_feed(spark, data_dir)).drop("feed")


def index_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the live messages and a poll of the stored posts into one collection and read it."""
    collection = _index_live_feed(spark, data_dir)
    jobs.index_stored_posts(
        spark, table_path(data_dir, "stored_posts"), collection, POLL_TIME
    )
    documents = read_table(spark, collection).filter(F.col("unparsed").isNull())
    return documents.select(
        *(
            "feed",
            "ts",
            "unit_id",
            "gender",
            "text",
            "tweet_text",
            "hashtags",
            "tweet_count",
        ),
        *("tweet_location", "normalized_location", "user_timezone"),
    )


def stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages and return the final hashtag and location totals."""
    out = scratch_folder(spark, "live-totals")
    source = table_path(data_dir, "post_messages")
    live_totals.keep_totals(spark, source, out, StreamSettings(f"{out}/checkpoint"))
    return live_totals.read_totals(spark, out)


def stream_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages and return the final hourly message counts."""
    out = scratch_folder(spark, "histogram")
    source = table_path(data_dir, "post_messages")
    streams.count_messages(
        spark, source, f"{out}/counts", StreamSettings(f"{out}/checkpoint")
    )
    return read_table(spark, f"{out}/counts")


def _raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted(
        files.parse_archived_posts(load(spark, data_dir, "post_files"))
    )


def _gazetteer(spark: SparkSession, data_dir: str) -> Gazetteer:
    return Gazetteer.build(load(spark, data_dir, "gazetteer"))


def _index_live_feed(spark: SparkSession, data_dir: str) -> str:
    out = scratch_folder(spark, "index")
    source = table_path(data_dir, "post_messages")
    streams.index_messages(
        spark, source, f"{out}/tweet", StreamSettings(f"{out}/checkpoint")
    )
    return f"{out}/tweet"
