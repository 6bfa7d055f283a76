"""Hashtag and location totals, maintained incrementally from the message stream.

A message can replace an earlier post, so plain running counts would overcount. Each micro-batch
retracts the contributions of replaced posts and adds those of the new versions; other posts are
never recomputed. Each post's contribution is kept in Spark's state store, hash-bucketed by post
id because every state key costs a Python call of several milliseconds. A micro-batch reads and
rewrites only the buckets that its messages hash to.
"""

import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from signalflow.functions.numbers import parse_integer
from signalflow.functions.text import has_content
from signalflow.plans.lineage import materialize
from signalflow.posts.messages import MEMBER_TYPES, decode_messages
from signalflow.posts.totals import explode_tags
from signalflow.sources.filesystem import Folder
from signalflow.sources.keyed_table import Batch, KeyedTable, MergeRule
from signalflow.sources.topics import open_topic
from signalflow.streaming.runner import StreamSettings, run_stream

STATE_BUCKETS = 2**14

_COUNTED_COLUMNS = ["hashtags", "tweet_count", "normalized_location"]
_LOWEST_OFFSET = -(2**63)
_BUCKETS_FILE = "_state_buckets"


def keep_totals(
    spark: SparkSession,
    source: str,
    target: str,
    stream: StreamSettings,
    buckets: int = STATE_BUCKETS,
) -> None:
    """Update the hashtag and location totals under `target` after every micro-batch.

    `buckets` only affects performance: fewer drain a backlog faster, while more make small batches
    cheaper. Allow about one per thousand posts. It cannot change for an existing checkpoint.
    """
    _pin_bucket_count(Folder(spark, stream.checkpoint), buckets)
    messages = open_topic(spark, source).subscribe(stream.batch_size)
    bucketed = decode_messages(messages).select(
        F.pmod(F.xxhash64("unit_id"), F.lit(buckets)).alias("bucket"),
        "unit_id",
        # A single null would make pandas cast the bucket's offsets to float and lose precision.
        F.coalesce("msg_offset", F.lit(_LOWEST_OFFSET)).alias("msg_offset"),
        F.to_json(F.struct(*_COUNTED_COLUMNS)).alias("post"),
    )
    changelog = bucketed.groupBy("bucket").applyInPandasWithState(
        _upsert_post_state,
        outputStructType="post string, sign long",
        stateStructType="posts binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    fields = F.from_json(
        "post", ", ".join(f"{name} {MEMBER_TYPES[name]}" for name in _COUNTED_COLUMNS)
    )
    changes = changelog.select(fields.alias("post"), "sign").select("post.*", "sign")
    totals = KeyedTable(spark, f"{target}/totals")
    totals.create(_compute_deltas(changes).schema, MergeRule(["kind", "term"], "sum"))

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A replayed batch must still be computed, since that is what advances the state.
        totals.upsert(_compute_deltas(materialize(batch_df)), batch)

    run_stream(changes, upsert_batch, stream)


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """Return `kind`, `term` and `total` for every hashtag and location used by a current post."""
    totals = KeyedTable(spark, f"{target}/totals").read().where(F.col("uses") > 0)
    amount = F.when(F.col("amounts") > 0, F.col("amount").try_cast("bigint"))
    return totals.select("kind", "term", amount.alias("total"))


def _pin_bucket_count(checkpoint: Folder, buckets: int) -> None:
    """Persist the bucket count and reject a change on resume, which would break state lookups."""
    if buckets < 1:
        raise ValueError(f"buckets must be at least 1, got {buckets}")
    if not checkpoint.exists(_BUCKETS_FILE):
        checkpoint.create_text(_BUCKETS_FILE, str(buckets))
    pinned = int(checkpoint.read_text(_BUCKETS_FILE))
    if pinned != buckets:
        raise ValueError(
            f"{checkpoint.path} was started with buckets={pinned}, not {buckets}"
        )


def _upsert_post_state(
    key: tuple, messages: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert a bucket's latest posts into state; emit new versions (+1) and retractions (-1)."""
    latest = {}
    for pdf in messages:
        for unit_id, version in zip(
            pdf["unit_id"], zip(pdf["msg_offset"], pdf["post"])
        ):
            latest[unit_id] = max(version, latest.get(unit_id, version))
    posts = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    changelog = []
    for unit_id, (offset, post) in latest.items():
        prev_offset, prev_post = posts.get(unit_id, (None, None))
        if prev_post is None or offset > prev_offset:
            posts[unit_id] = offset, post
            changelog += [(post, 1), (prev_post, -1)] if prev_post else [(post, 1)]
    if changelog:
        state.update((zlib.compress(json.dumps(posts).encode(), zlib.Z_BEST_SPEED),))
        yield pd.DataFrame(changelog, columns=["post", "sign"])


def _compute_deltas(posts: DataFrame) -> DataFrame:
    """Compute signed deltas to the totals. `uses` and `amounts` distinguish 0 from no data."""
    country = F.col("normalized_location")
    sign = F.col("uses")
    amount = F.col("amount")
    tags = explode_tags(posts).select(F.lit("hashtag"), "hashtag", F.lit(1), "sign")
    locations = posts.where(has_content(country)).select(
        F.lit("location"), country, parse_integer(F.col("tweet_count")), "sign"
    )
    deltas = {
        # Use a wider type than the result so a huge count that is later retracted cannot overflow.
        "amount": amount.cast("decimal(38,0)") * sign,
        "amounts": F.when(amount.isNotNull(), sign).otherwise(0),
    }
    return (
        tags.union(locations).toDF("kind", "term", "amount", "uses").withColumns(deltas)
    )
