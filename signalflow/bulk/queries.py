"""Bulk import and export queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalflow.bulk import exporting, importing, restoring
from signalflow.bulk.dialect import Dialect
from signalflow.plans.lineage import scratch_folder
from signalflow.sources.catalog import SCHEMAS, load, table_path
from signalflow.sources.tables import read_table

ACCOUNT_SCHEMA = """
    handle string, visits bigint, balance decimal(18,2), verified boolean, joined_at timestamp,
    topics array<string>
"""
ACCOUNT_KEYS = ["handle"]
ACCOUNT_FILES = importing.ImportOptions(
    columns=["handle", "visits", "balance", "verified", "joined_at", "topics", "note"],
    skip_columns=["note"],
)
REGIONAL = Dialect(
    delimiter=";",
    null_marker="NULL",
    true_word="yes",
    false_word="no",
    decimal_separator=",",
    thousands_separator=".",
)
EXPORTED_COLUMNS = [
    "profile_id",
    "handle",
    "display_name",
    "followers",
    "balance",
    "verified",
    "joined_at",
    "avatar",
]


def validate_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed values or reject reason for each account line in the regional dialect."""
    lines = load(spark, data_dir, "import_lines").filter(F.col("dialect") == "regional")
    schema = StructType.fromDDL(ACCOUNT_SCHEMA)
    validated = importing.validate_lines(
        lines.select("line_id", "line_text"),
        schema,
        ACCOUNT_KEYS,
        REGIONAL,
        ACCOUNT_FILES,
    )
    df, report = importing.quarantine_rejected_lines(
        validated, scratch_folder(spark, "import-errors")
    )
    print(report)
    return df


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export profiles to CSV files of at most 10,000 records and read back the raw fields."""
    table = table_path(data_dir, "user_profiles")
    csv_dir = scratch_folder(spark, "export") + "/csv"
    row_count = exporting.export_csv(
        spark, table, csv_dir, EXPORTED_COLUMNS, max_records_per_file=10_000
    )
    print(f"{row_count} rows exported")
    records = exporting.read_exported(spark, csv_dir, EXPORTED_COLUMNS)
    return records.withColumn("profile_id", F.col("profile_id").cast("bigint"))


def restore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles, including all nested columns, after a round trip through CSV."""
    source = table_path(data_dir, "user_profiles")
    work_dir = scratch_folder(spark, "restore")
    backup = f"{work_dir}/backup"
    target = f"{work_dir}/profiles"
    schema = SCHEMAS["user_profiles"]
    print(
        restoring.restore_table(spark, source, backup, target, ["profile_id"], schema)
    )
    return read_table(spark, target)
