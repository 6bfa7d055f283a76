"""Import CSV files into a typed keyed table, quarantining invalid lines."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalflow.bulk.dialect import Dialect
from signalflow.operators.keyed import latest_by_key
from signalflow.operators.rejects import (
    filter_accepted,
    observe_counts,
    first_reject_reason,
)
from signalflow.plans.lineage import materialize
from signalflow.plans.projection import compute_once
from signalflow.sources.keyed_table import KeyedTable, MergeRule
from signalflow.sources.lines import read_lines
from signalflow.sources.quoted_csv import assemble_records, number_records


@dataclass(frozen=True)
class ImportOptions:
    """Options that control which columns and rows are imported.

    `columns` lists the fields in file order and defaults to the table's columns; those in
    `skip_columns` are not loaded. `skip_rows` and `max_rows` count records across all files in
    filename order, excluding headers. `max_errors` limits the number of rejected records (None
    for no limit). The line terminator is LF or CRLF, or CR alone if `bare_cr` is set.
    """

    columns: Sequence[str] = ()
    skip_columns: Sequence[str] = ()
    skip_rows: int = 0
    max_rows: int | None = None
    max_errors: int | None = None
    bare_cr: bool = False


class ImportReport(NamedTuple):
    """Accepted and rejected line counts, and the quarantine directory."""

    imported: int
    rejected: int
    error_folder: str


class ErrorBudgetExceeded(RuntimeError):
    """Too many lines were rejected. Error files are still written, and the table is unchanged."""


def validate_lines(
    lines: DataFrame,
    schema: StructType,
    keys: Sequence[str],
    dialect: Dialect,
    options: ImportOptions,
) -> DataFrame:
    """Parse `line_text` into the columns of `schema` and add a reject `reason` for invalid lines.

    The reason is the first failed check, in order: `broken_quoting`, `wrong_width`, `null_key`,
    `bad_value`. The parsed columns are null for rejected lines.
    """
    file_columns = list(options.columns or schema.names)
    if unknown := set(file_columns) - set(schema.names) - set(options.skip_columns):
        raise ValueError(
            f"the table has no columns {sorted(unknown)}; skip them or add them"
        )
    fields = F.col("_fields")
    raw_values = F.col("_texts")
    values = F.col("_values")

    def get_raw_value(name: str) -> Column:
        if name not in file_columns or name in options.skip_columns:
            return F.lit(None).cast("string").alias(name)
        return dialect.text(fields, file_columns.index(name)).alias(name)

    parsed_cols = [
        dialect.parse(raw_values[f.name], f.dataType).alias(f.name) for f in schema
    ]
    parse_failures = (
        raw_values[name].isNotNull() & values[name].isNull() for name in schema.names
    )
    reject_conditions = {
        "broken_quoting": ~dialect.is_whole(F.col("line_text")),
        "wrong_width": F.size(fields) != len(file_columns),
        "null_key": reduce(or_, (raw_values[name].isNull() for name in keys)),
        "bad_value": reduce(or_, parse_failures),
    }
    is_accepted = F.col("reason").isNull()
    return (
        lines.transform(compute_once, "_fields", dialect.split(F.col("line_text")))
        .transform(compute_once, "_texts", F.struct(*map(get_raw_value, schema.names)))
        .transform(compute_once, "_values", F.struct(*parsed_cols))
        .withColumn("reason", first_reject_reason(reject_conditions))
        .withColumns({name: F.when(is_accepted, values[name]) for name in schema.names})
        .drop("_fields", "_texts", "_values")
    )


def quarantine_rejected_lines(
    validated: DataFrame, errors: str
) -> tuple[DataFrame, ImportReport]:
    """Write rejected lines verbatim to a new directory under `errors`, partitioned by `reason`.

    Returns all input rows, materialized and without `line_text`, and a report of their counts.
    """
    is_rejected = F.col("reason").isNotNull()
    lines, observation = observe_counts(validated)
    df = materialize(
        lines.withColumn("line_text", F.when(is_rejected, F.col("line_text")))
    )
    error_dir = f"{errors}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.filter(is_rejected).select("reason", "line_text").write.partitionBy(
        "reason"
    ).text(error_dir)
    report = ImportReport(
        observation.get["accepted"], observation.get["rejected"], error_dir
    )
    return df.drop("line_text"), report


def import_csv(
    spark: SparkSession,
    table: str,
    patterns: list[str],
    errors: str,
    dialect: Dialect = Dialect(),
    options: ImportOptions = ImportOptions(),
) -> ImportReport:
    """Upsert all matching CSV files into a keyed table, keeping the last record per key."""
    target = KeyedTable(spark, table)
    df, report = quarantine_rejected_lines(
        _validate_files(spark, target, patterns, dialect, options), errors
    )
    if options.max_errors is not None and report.rejected > options.max_errors:
        raise ErrorBudgetExceeded(
            f"{report} exceeds the budget of {options.max_errors} errors"
        )
    target.upsert(
        latest_by_key(filter_accepted(df), target.keys, ["_order"]).drop("_order")
    )
    return report


def validate_csv(
    spark: SparkSession,
    table: str,
    patterns: list[str],
    errors: str,
    dialect: Dialect = Dialect(),
    options: ImportOptions = ImportOptions(),
) -> ImportReport:
    """Validate CSV files against a keyed table and write error files, without loading any data."""
    validated = _validate_files(
        spark, KeyedTable(spark, table), patterns, dialect, options
    )
    return quarantine_rejected_lines(validated.select("line_text", "reason"), errors)[1]


def create_table(
    spark: SparkSession, table: str, schema: str, keys: list[str], reset: bool = False
) -> None:
    """Create an empty keyed table for imports, replacing an existing one only if `reset` is set."""
    KeyedTable(spark, table).create(StructType.fromDDL(schema), MergeRule(keys), reset)


def _validate_files(
    spark: SparkSession,
    table: KeyedTable,
    patterns: list[str],
    dialect: Dialect,
    options: ImportOptions,
) -> DataFrame:
    """Read and validate CSV records, adding an `_order` column.

    Row numbers are computed only when `skip_rows` or `max_rows` requires them.
    """
    line_sep = "\r" if options.bare_cr else "\n"
    records = assemble_records(
        read_lines(spark, patterns, dialect.charset, line_sep), dialect
    )
    if dialect.header:
        records = records.filter(F.col("line_no") > 1)
    if options.skip_rows or options.max_rows is not None:
        row_number = F.col("record_no") - options.skip_rows
        within_limit = (
            F.lit(True) if options.max_rows is None else row_number <= options.max_rows
        )
        records = number_records(records).filter((row_number > 0) & within_limit)
    lines = records.select("ordinal", "record").toDF("_order", "line_text")
    return validate_lines(lines, table.read().schema, table.keys, dialect, options)
