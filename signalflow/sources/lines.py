"""Readers for line-oriented text files and unquoted delimited files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalflow.functions.text import decode_bytes
from signalflow.operators.schemas import coerce, union_sources
from signalflow.plans.lookups import Lookup
from signalflow.sources.tables import file_stream_reader

# Columns that identify an input split, the byte range of a file read by a single task.
SPLIT_KEYS = ["source_file", "split_start"]

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_lines(
    spark: SparkSession,
    paths: str | list[str],
    charset: str = "UTF-8",
    delimiter: str | None = "\n",
) -> DataFrame:
    """Read each line into `line_text` as valid UTF-8, with `SPLIT_KEYS` and any partition columns.

    Large files are split across tasks. If `delimiter` is None, LF, CRLF and CR are all accepted.
    The charset must encode the delimiter the same way as UTF-8, as ISO-8859-1 does for ASCII. A
    byte order mark (BOM) at the start of a file is skipped.
    """
    return _decode_lines(_scan(spark, paths, delimiter), charset)


def read_lines_preserving_bom(
    spark: SparkSession, path: str, charset: str, delimiter: str
) -> DataFrame:
    """Like `read_lines`, but preserve a file's leading bytes when they match the UTF-8 BOM.

    Spark's reader strips them, which is detected by the file size exceeding the bytes read.
    """
    lines = with_position(_scan(spark, path, delimiter))
    bytes_read = F.sum(F.octet_length("value") + len(delimiter.encode())).alias("read")
    splits = summarize_splits(lines, [bytes_read, F.max("file_size").alias("stored")])
    has_bom = F.col("stored") > F.sum("read").over(Window.partitionBy("source_file"))
    numbered_df = with_line_numbers(
        lines, splits.select(*SPLIT_KEYS, "numbering", has_bom.alias("has_mark"))
    )
    bom = F.when(F.col("has_mark") & (F.col("line_no") == 1), F.lit(_BYTE_ORDER_MARK))
    restored_df = numbered_df.withColumn(
        "value", F.concat_ws("", bom.cast("string"), "value")
    )
    return _decode_lines(restored_df.select(*lines.drop("position").columns), charset)


def read_mixed_lines(
    spark: SparkSession, charsets: dict[str, str], delimiter: str = "\n"
) -> DataFrame:
    """Read lines from multiple paths as valid UTF-8, given a mapping of path to charset."""
    sources = {
        path: read_lines_preserving_bom(spark, path, charsets[path], delimiter)
        for path in charsets
    }
    return union_sources(sources, "source_path")


def stream_lines(
    spark: SparkSession,
    folder: str,
    charset: str = "UTF-8",
    delimiter: str | None = "\n",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like `read_lines`, but stream files arriving under `folder`. Files never span batches."""
    reader = file_stream_reader(spark, files_per_batch)
    return _decode_lines(
        _with_file_metadata(reader.text(folder, lineSep=delimiter)), charset
    )


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    schema: str,
    separator: str = "\t",
    charset: str = "UTF-8",
) -> DataFrame:
    """Read headerless, unquoted files using `schema`. Missing or invalid fields become null."""
    lines = read_lines(spark, paths, charset)
    fields_df = lines.select(F.split("line_text", re.escape(separator)).alias("fields"))
    return fields_df.select(
        *(
            coerce(F.get("fields", index), field.dataType).alias(field.name)
            for index, field in enumerate(StructType.fromDDL(schema))
        )
    )


def with_position(lines: DataFrame) -> DataFrame:
    """Add a `position` column that is consecutive within each split.

    Call this before any shuffle to keep it deterministic: a retried task then reads the same
    bytes in the same order and assigns the same positions.
    """
    return lines.withColumn("position", F.monotonically_increasing_id())


def summarize_splits(lines: DataFrame, agg_exprs: Sequence[Column] = ()) -> DataFrame:
    """Return one row per split with `agg_exprs` and the `numbering` for `with_line_numbers`."""
    splits = lines.groupBy(*SPLIT_KEYS).agg(
        F.min("position").alias("first"), F.max("position").alias("last"), *agg_exprs
    )
    line_count = F.col("last") - F.col("first") + 1

    def compute_offset(*keys: str) -> Column:
        return F.sum(line_count).over(
            Window.partitionBy(*keys).orderBy(*SPLIT_KEYS)
        ) - F.col("last")

    offsets = compute_offset("source_file").alias("line_no"), compute_offset().alias(
        "ordinal"
    )
    return splits.withColumn("numbering", F.struct("first", "last", *offsets)).drop(
        "first", "last"
    )


def with_line_numbers(lines: DataFrame, splits: DataFrame | None = None) -> DataFrame:
    """Derive `line_no` (per file) and `ordinal` (across files in name order) from `position`.

    Both are 1-based. To avoid sorting the lines, each line's index within its split is added to
    the total line count of the preceding splits. Extra columns in `splits` are passed through.
    """
    # Hash the split keys so that a million splits fit in a broadcast. Positions are unique across
    # splits, so the range condition keeps the join correct even if two hashes collide.
    split_hash = F.xxhash64(*SPLIT_KEYS)
    summary_df = summarize_splits(lines) if splits is None else splits
    lookup = Lookup.stored(
        summary_df.withColumn("_split", split_hash).drop(*SPLIT_KEYS)
    )
    numbering = F.col("numbering")
    position = F.col("position")
    in_split = position.between(numbering["first"], numbering["last"])
    error = F.raise_error(
        "the files, or their splits, changed while they were being read"
    )
    number_cols = {
        n: F.coalesce(numbering[n] + position, error) for n in ("line_no", "ordinal")
    }
    joined_df = lookup.join_onto(
        lines.withColumn("_split", split_hash), ["_split"], where=in_split
    )
    return joined_df.withColumns(number_cols).drop("_split", "numbering")


def _scan(
    spark: SparkSession, paths: str | list[str], delimiter: str | None
) -> DataFrame:
    """Scan text files with splits that are stable across passes, even if executor counts change.

    Spark sizes splits by the number of cores currently available. A scan uses the config of the
    session that created it, so that number is pinned in a separate session. The union with an
    empty DataFrame rebinds the result to the caller's session.
    """
    scan_session = spark.newSession()
    defaults = {_MIN_PARTITIONS_CONF: spark.sparkContext.defaultParallelism}
    for name, value in (
        defaults | spark.conf.getAll
    ).items() - scan_session.conf.getAll.items():
        if scan_session.conf.isModifiable(name) or not name.startswith("spark."):
            scan_session.conf.set(name, value)
    scan_df = _with_file_metadata(scan_session.read.text(paths, lineSep=delimiter))
    return spark.createDataFrame([], scan_df.schema).limit(0).union(scan_df)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    fields = dict(
        source_file="file_path", split_start="file_block_start", file_size="file_size"
    )
    return df.withColumns(
        {name: F.col("_metadata")[field] for name, field in fields.items()}
    )


def _decode_lines(lines: DataFrame, charset: str) -> DataFrame:
    text = decode_bytes(F.col("value"), charset)
    return lines.withColumn("line_text", text).drop("value", "file_size")
