"""Post JSON messages: encoding, strict decoding, log compaction and search documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalflow.functions.documents import (
    is_string_or_integer,
    is_too_deep,
    parse_json,
    quote_long_integers,
)
from signalflow.functions.times import utc_date
from signalflow.operators.keyed import latest_by_key
from signalflow.operators.rejects import filter_accepted, first_reject_reason
from signalflow.plans.projection import compute_once
from signalflow.sources.collection import INDEX_DAY

ID_MEMBER = "_unit_id"

# Message fields other than the id. Each maps to a column of the same name.
MEMBER_TYPES = {
    "gender": "string",
    "text": "string",
    "hashtags": "array<string>",
    "tweet_count": "string",
    "tweet_location": "string",
    "normalized_location": "string",
    "user_timezone": "string",
}
POST_COLUMNS = ["unit_id", *MEMBER_TYPES]


def encode_payload() -> Column:
    """Serialize the `POST_COLUMNS` as a JSON message, including null fields."""
    fields = F.struct(F.col("unit_id").alias(ID_MEMBER), *MEMBER_TYPES)
    return F.to_json(fields, {"ignoreNullFields": "false"})


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each `payload` into the `POST_COLUMNS` and add a reject `reason` if it is invalid.

    The reason is `not_object` unless the payload is a single well-formed JSON object, and
    `missing_id` unless its id is a non-empty string or an integer. A payload that exceeds
    Spark's nesting limit is `too_deep`. Integers of any length are converted to strings. Missing
    fields and non-array hashtags become null.
    """
    # Read the id and hashtags as variants to preserve their JSON types for validation.
    types = {**MEMBER_TYPES, ID_MEMBER: "variant", "hashtags": "variant"}
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    )
    payload, post = F.col("payload"), F.col("_post")
    parsed = compute_once(
        messages, "_post", parse_json(quote_long_integers(payload), schema)
    )
    with_id = compute_once(parsed, "unit_id", post[ID_MEMBER].try_cast("string"))
    has_id = is_string_or_integer(post[ID_MEMBER]) & (F.col("unit_id") != "")
    reject_rules = {
        "too_deep": post.isNull() & is_too_deep(payload),
        "not_object": post.isNull(),
        "missing_id": ~has_id.eqNullSafe(True),
    }
    fields = {name: post[name].try_cast(dtype) for name, dtype in MEMBER_TYPES.items()}
    return with_id.withColumns(
        {**fields, "reason": first_reject_reason(reject_rules)}
    ).drop("_post")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return the valid messages with `payload` replaced by the `POST_COLUMNS`."""
    return filter_accepted(parse_messages(messages)).drop("payload")


def compact_log(messages: DataFrame) -> DataFrame:
    """Return the latest valid message per id, unchanged, with a count of the id's `versions`."""
    valid = filter_accepted(parse_messages(messages)).select(
        "unit_id", *messages.columns
    )
    return latest_by_key(valid, ["unit_id"], ["msg_offset"], versions=F.count("*"))


def current_posts(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the id, offset and given columns of the latest valid message per id."""
    posts = decode_messages(messages).select("unit_id", "msg_offset", *columns)
    return latest_by_key(posts, ["unit_id"], ["msg_offset"])


def to_documents(messages: DataFrame) -> DataFrame:
    """Build one search document per non-null payload.

    Payloads that cannot be parsed as a JSON object are preserved in `unparsed`.
    """
    parsed = parse_messages(messages.filter(F.col("payload").isNotNull()))
    unparsed = F.when(F.col("reason") != "missing_id", F.col("payload"))
    day = utc_date(F.col("ts"))
    return parsed.select(
        "msg_offset",
        "ts",
        day.alias(INDEX_DAY),
        *POST_COLUMNS,
        unparsed.alias("unparsed"),
    )
