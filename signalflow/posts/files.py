"""Readers for the three post file formats, from directories or an archive table of records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.functions.text import decode_bytes
from signalflow.operators.rejects import first_reject_reason, rejected
from signalflow.plans.lookups import Lookup
from signalflow.sources.lines import read_delimited, read_lines, stream_lines
from signalflow.sources.quoted_csv import assemble_records, parse_records

RAW_CHARSET = "ISO-8859-1"

# Declared schemas: the fields in use, all strings, keyed by 0-based position. Raw records have
# 26 fields and cleaned records have 27.
POST_FIELDS = {
    0: "unit_id",
    5: "gender",
    19: "text",
    21: "tweet_count",
    24: "tweet_location",
    25: "user_timezone",
}
CLEANED_FIELDS = POST_FIELDS | {26: "cleaned_location"}
TABBED_SCHEMA = "name string, text string, hashtags string, tweet_count int"


def read_raw_posts(
    spark: SparkSession, path: str, require_id: bool = False
) -> DataFrame:
    """Read Latin-1 post files with a header and LF, CRLF or CR line endings.

    Returns the `POST_FIELDS` and each record's file position. Records with malformed quoting, too
    few fields or a missing required id get a `reason` and keep their raw text in `record`.
    """
    return parse_raw_lines(
        read_lines(spark, path, RAW_CHARSET, delimiter=None), require_id
    )


def stream_raw_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataFrame:
    """Stream lines from incoming raw post files. Parse each micro-batch with `parse_raw_lines`."""
    return stream_lines(spark, folder, RAW_CHARSET, None, files_per_batch)


def parse_raw_lines(lines: DataFrame, require_id: bool = False) -> DataFrame:
    """Parse lines as `read_raw_posts` does. `lines` must contain complete files."""
    return _parse_and_validate(
        assemble_records(lines).filter(F.col("line_no") > 1), require_id
    )


def parse_archived_posts(archive: DataFrame) -> DataFrame:
    """Parse an archive with one row per record as `read_raw_posts` does, keeping `record_id`."""
    raw = archive.filter(F.col("layout") == "raw")
    headers = raw.groupBy("file_name").agg(F.min("record_id").alias("record_id"))
    data_rows = Lookup.stored(headers.drop("file_name")).join_onto(
        raw, ["record_id"], "left_anti"
    )
    text = F.regexp_replace(decode_bytes(F.col("record"), RAW_CHARSET), "\r\n?", "\n")
    return _parse_and_validate(
        data_rows.select("record_id", text.alias("record")), require_id=False
    )


def rejected_records(posts: DataFrame) -> DataFrame:
    """Return the rejected records from raw post files, keyed by `<file>:<line>`."""
    return rejected(
        posts, "read", F.concat_ws(":", "source_file", "line_no"), F.col("record")
    )


def read_cleaned_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless 27-column UTF-8 files. Missing fields default to ''."""
    records = assemble_records(read_lines(spark, path))
    return parse_records(records, CLEANED_FIELDS).select(*CLEANED_FIELDS.values())


def read_tabbed_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the four-column TSV files, treating quotes as literal characters."""
    return read_delimited(spark, path, TABBED_SCHEMA)


def _parse_and_validate(records: DataFrame, require_id: bool) -> DataFrame:
    checks = {"broken_quoting": F.col("is_broken"), "short_record": F.col("is_short")}
    if require_id:
        checks["missing_id"] = F.col("unit_id") == ""
    return (
        parse_records(records, POST_FIELDS)
        .withColumn("reason", first_reject_reason(checks))
        .withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
        .drop("is_short", "is_broken")
    )
