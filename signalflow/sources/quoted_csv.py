"""Parse CSV files whose quoted fields may contain delimiters, line breaks and quotes.

Spark's multiline CSV reader processes each file in a single task and requires one known line
separator per file. This module reads files as splittable text instead, then reassembles the
lines into records.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from signalflow.functions.csv import Quoting
from signalflow.plans.lineage import materialize
from signalflow.plans.projection import compute_once
from signalflow.sources.lines import (
    SPLIT_KEYS,
    summarize_splits,
    with_line_numbers,
    with_position,
)

SPREADSHEET_QUOTING = Quoting()


def assemble_records(
    lines: DataFrame, quoting: Quoting = SPREADSHEET_QUOTING
) -> DataFrame:
    """Assemble the lines of complete files into one `record` per row, joining lines with LF.

    A record keeps the `source_file`, `split_start`, `line_no` and `ordinal` of its first line.
    A line whose quote is unterminated, or is closed mid-field, becomes a single-line record, and
    parsing resumes at the next line.

    The first pass finds splits that start mid-record. The second reassigns their leading lines
    to the split where that record started, so no task holds more than one split plus one record.
    """
    text = F.col("line_text")
    opens_quote = F.col("from_outside")
    prefixed = F.concat(F.lit(quoting.quote), text)
    # For a line that starts inside quotes: true if it completes the record, false if the record
    # is malformed, and null if the record continues.
    closes_record = F.when(
        text.contains(quoting.quote) & ~quoting.ends_open(prefixed),
        quoting.is_whole(prefixed),
    )
    # Compute whether each line ends inside quotes for both possible starting states.
    lines = (
        with_position(lines)
        .withColumns({"from_outside": quoting.ends_open(text), "closes": closes_record})
        .withColumn(
            "from_inside", F.col("closes").isNull() | (~F.col("closes") & opens_quote)
        )
    )
    is_leading = F.col("position") <= F.coalesce("first_close", "position")
    owner_split = F.coalesce(F.when(is_leading, F.col("continues")), "split_start")
    assigned_df = with_line_numbers(lines, _link_splits(lines)).withColumn(
        "split_start", owner_split
    )

    split_window = Window.partitionBy(*SPLIT_KEYS).orderBy("ordinal")
    has_valid_close = (
        F.expr("lead(closes) IGNORE NULLS").over(split_window).eqNullSafe(True)
    )
    ends_record = ~(F.col("ends_inside") & F.col("gets_closed"))
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    sorted_lines = F.sort_array(F.collect_list(F.struct("ordinal", text)))["line_text"]
    return (
        _with_quote_state(
            assigned_df.withColumn("gets_closed", has_valid_close), split_window
        )
        .withColumn("_finished", F.count_if(ends_record).over(preceding_window))
        .groupBy(*SPLIT_KEYS, "_finished")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min("ordinal").alias("ordinal"),
            F.array_join(sorted_lines, "\n").alias("record"),
        )
        .withColumn("record", F.expr(r"trim(TRAILING '\r' FROM record)"))
        .drop("_finished")
    )


def number_records(records: DataFrame) -> DataFrame:
    """Add `record_no`, a 1-based sequence number across all files in name order."""
    records = materialize(records)
    preceding_window = Window.orderBy(*SPLIT_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_offset = F.zeroifnull(F.sum(F.count("*")).over(preceding_window)).alias(
        "record_no"
    )
    row_number = F.row_number().over(Window.partitionBy(*SPLIT_KEYS).orderBy("ordinal"))
    joined_df = records.join(records.groupBy(*SPLIT_KEYS).agg(split_offset), SPLIT_KEYS)
    return joined_df.withColumn("record_no", F.col("record_no") + row_number)


def parse_records(records: DataFrame, fields: Mapping[int, str]) -> DataFrame:
    """Add the string columns that `fields` maps by position, plus `is_short` and `is_broken`.

    Empty and missing fields become empty strings. Unmapped fields are ignored.
    """
    record = F.col("record")
    raw_fields = F.col("_fields")
    columns = {
        name: SPREADSHEET_QUOTING.field_text(raw_fields, i)
        for i, name in fields.items()
    }
    columns["is_short"] = F.size(raw_fields) <= max(fields)
    columns["is_broken"] = ~SPREADSHEET_QUOTING.is_whole(record)
    fields_df = compute_once(records, "_fields", SPREADSHEET_QUOTING.split(record))
    return fields_df.withColumns(columns).drop("_fields")


def _link_splits(lines: DataFrame) -> DataFrame:
    """Summarize splits, linking any that start mid-record to the split where the record started.

    `continues` identifies that earlier split. The record extends up to position `first_close`.
    """
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    position = F.col("position")
    close_position = F.when(F.col("closes").isNotNull(), position)
    agg_exprs = [
        F.max(F.when(outside == inside, F.struct(position, inside))).alias("settled"),
        F.collect_list(F.when(outside & ~inside, position)).alias("flips"),
        F.min(close_position).alias("first_close"),
        F.min_by("closes", close_position).alias("closes"),
    ]
    later_toggles = F.filter(
        "flips", lambda pos: pos > F.coalesce("settled.position", F.lit(-1))
    )
    transitions = {
        name: F.coalesce("settled.from_inside", F.lit(state))
        != (F.size(later_toggles) % 2 == 1)
        for name, state in (("from_outside", False), ("from_inside", True))
    }
    file_window = Window.partitionBy("source_file").orderBy("split_start")
    has_valid_close = F.last("closes", True).over(
        file_window.orderBy(F.desc("split_start"))
    )
    splits = _with_quote_state(
        summarize_splits(lines, agg_exprs).withColumns(transitions), file_window
    )
    is_quote_open = F.lag("ends_inside", 1, False).over(file_window)
    splits = splits.withColumn(
        "begins_inside", is_quote_open & has_valid_close.eqNullSafe(True)
    )
    begins_inside = F.col("begins_inside")
    owner = F.when(
        ~begins_inside | F.col("first_close").isNotNull(), F.col("split_start")
    )
    prev_owner = F.last(owner, True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continued_split = F.when(begins_inside, prev_owner).alias("continues")
    return splits.select(*SPLIT_KEYS, "numbering", "first_close", continued_split)


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `ends_inside`, indicating whether each line or split in `window` ends inside quotes.

    Each row preserves the quote state, toggles it, or resets it to a fixed value. The current
    state is therefore the last reset value combined with the parity of the toggles since then.
    """
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts_df = df.withColumn(
        "_flips", F.count(F.when(outside & ~inside, True)).over(cumulative)
    )
    toggles = F.col("_flips")
    offset = F.last(F.when(outside == inside, inside.cast("int") - toggles), True).over(
        cumulative
    )
    return counts_df.withColumn(
        "ends_inside", (F.coalesce(offset, F.lit(0)) + toggles) % 2 == 1
    )
