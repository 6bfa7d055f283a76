"""Parse Common and Combined Log Format lines into typed request columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.functions.times import parse_log_time
from signalflow.operators.rejects import filter_accepted, first_reject_reason
from signalflow.plans.projection import compute_once

REQUEST_FIELDS = [
    "remote_ip",
    "user_name",
    "ts",
    "method",
    "url",
    "http_version",
    "response_code",
    "bytes",
    "referrer",
    "agent",
]

# Two line formats are supported: a request, and a connection that sent no request.
_TEXT = r"[^\r\n]*?"
_TIME = r"\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}"
_USER_AND_TIME = rf"({_TEXT}) \[({_TIME})\]"
_REQUEST = (
    rf'{_USER_AND_TIME} "(\w+) ({_TEXT}) HTTP/([\d.]+)" (\d{{3}}) (?:(\d+)|-)'
    r'(?: ("[^"\r\n]*+)")?(?: ("[^"\r\n]*+)")?'
)
_NO_REQUEST = rf'{_USER_AND_TIME} "-" (\d{{3}}) -'
_LINE = rf"\A(?:(\S++) - (?:{_REQUEST}|{_NO_REQUEST}))?(?s:.*)"

# Fields never contain a newline, so a single regex match can rewrite a line as newline-delimited
# fields. Capture groups 11 to 13 belong to `_NO_REQUEST`. Referrer and agent keep their opening
# quote to distinguish an empty value from a missing one.
_FIELD_LINES = "\n".join(
    ["$1", "$2$11", "$3$12", "$4", "$5", "$6", "$7$13", "$8", "$9", "$10"]
)


def validate_lines(events: DataFrame, column: str = "message") -> DataFrame:
    """Parse each line into `REQUEST_FIELDS` and add a reject `reason` for invalid requests."""
    field_array = F.split(F.regexp_replace(column, _LINE, _FIELD_LINES), "\n")
    raw_fields = {
        name: F.get("_texts", index) for index, name in enumerate(REQUEST_FIELDS)
    }
    split_df = compute_once(events, "_texts", field_array)
    timestamped_df = compute_once(split_df, "ts", parse_log_time(raw_fields["ts"]))
    has_request = raw_fields["method"] != ""
    has_bytes = raw_fields["bytes"] != ""
    response_bytes = F.when(has_bytes, raw_fields["bytes"].try_cast("bigint"))
    reject_conditions = {
        "no_match": F.col(column).isNull() | (raw_fields["remote_ip"] == ""),
        "impossible_time": F.col("ts").isNull(),
        "bytes_overflow": has_bytes & response_bytes.isNull(),
    }
    parsed_fields = {
        "remote_ip": raw_fields["remote_ip"],
        "user_name": raw_fields["user_name"],
        "method": F.when(has_request, raw_fields["method"]),
        "url": F.when(has_request, raw_fields["url"]),
        "http_version": F.when(has_request, raw_fields["http_version"]),
        "response_code": F.nullif(raw_fields["response_code"], F.lit("")).try_cast(
            "int"
        ),
        "bytes": response_bytes,
        "referrer": _strip_leading_quote(raw_fields["referrer"]),
        "agent": _strip_leading_quote(raw_fields["agent"]),
        "reason": first_reject_reason(reject_conditions),
    }
    return timestamped_df.withColumns(parsed_fields).drop("_texts")


def parse_access_logs(events: DataFrame) -> DataFrame:
    """Return `event_id` and `REQUEST_FIELDS` for each event whose `message` is a valid request."""
    return filter_accepted(validate_lines(events)).select("event_id", *REQUEST_FIELDS)


def _strip_leading_quote(text: Column) -> Column:
    return F.when(text != "", F.substr(text, F.lit(2)))
