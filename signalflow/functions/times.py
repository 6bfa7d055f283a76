"""Parse, round and format timestamps in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
_UTC_OFFSET = f"[+-]{_HOUR}{_MINUTE_OR_SECOND}"
_ISO_TIME = rf"\A\d{{4}}-\d\d-\d\d(?:[ T]{_HOUR}:{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND})?)?(?:{_UTC_OFFSET})?\z"
_LOG_TIME = rf"\A\d\d/[A-Z][a-z]{{2}}/\d{{4}}:{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND} {_UTC_OFFSET}\z"


def floor_time(instant: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval`, aligned to the Unix epoch."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(interval // timedelta.resolution))
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def format_utc(instant: Column, pattern: str) -> Column:
    """Format a timestamp in UTC using a Spark datetime pattern."""
    return F.when(
        instant.isNotNull(), F.to_csv(F.struct(instant), _utc_csv_options(pattern))
    )


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse a UTC timestamp, or return null if it does not match. Inverse of `format_utc`."""
    return F.from_csv(text, "instant timestamp", _utc_csv_options(pattern))["instant"]


def parse_iso_time(text: Column) -> Column:
    """Parse `yyyy-mm-dd` with optional `[ T]HH:mm[:ss]` and `+hhmm`/`-hhmm`; null if invalid."""
    hour_minute_seconds = (
        _parse_two_digits(text, 12) * 3600 + _parse_two_digits(text, 15) * 60
    )
    seconds = (
        F.when(F.substring(text, 14, 1) == ":", hour_minute_seconds).otherwise(0)
        + F.when(
            F.substring(text, 17, 1) == ":", _parse_two_digits(text, 18)
        ).otherwise(0)
        - F.when(
            F.substring(text, -5, 1).isin("+", "-"), _utc_offset_seconds(text)
        ).otherwise(0)
    )
    return F.when(
        text.rlike(_ISO_TIME), _build_timestamp(F.substring(text, 1, 10), seconds)
    )


def parse_log_time(text: Column) -> Column:
    """A web-log time like `07/Mar/2024:09:05:01 -0500` as an instant; else null."""
    month = F.find_in_set(F.substring(text, 4, 3), F.lit(MONTHS))
    date = F.concat_ws("-", F.substring(text, 8, 4), month, F.substring(text, 1, 2))
    seconds = (
        _parse_two_digits(text, 13) * 3600
        + _parse_two_digits(text, 16) * 60
        + _parse_two_digits(text, 19)
    )
    return F.when(
        text.rlike(_LOG_TIME),
        _build_timestamp(date, seconds - _utc_offset_seconds(text)),
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO or access log timestamp. Invalid dates return null instead of rolling over."""
    return F.coalesce(parse_iso_time(text), parse_log_time(text))


def _utc_csv_options(pattern: str) -> dict[str, str]:
    # Unlike date_format and to_timestamp, the CSV functions accept a time zone option.
    return {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\x01"}


def _build_timestamp(date: Column, seconds: Column) -> Column:
    return F.timestamp_seconds(
        F.unix_date(date.try_cast("date")).cast("bigint") * 86400 + seconds
    )


def _utc_offset_seconds(text: Column) -> Column:
    sign = F.when(F.substring(text, -5, 1) == "-", -1).otherwise(1)
    return sign * (
        _parse_two_digits(text, -4) * 3600 + _parse_two_digits(text, -2) * 60
    )


def _parse_two_digits(text: Column, position: int) -> Column:
    return F.substring(text, position, 2).try_cast("int")
