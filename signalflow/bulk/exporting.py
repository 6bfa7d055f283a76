"""Export a typed table to CSV, with an optional limit on records per file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from signalflow.bulk.dialect import Dialect
from signalflow.sources.tables import read_table


def export_csv(
    spark: SparkSession,
    table: str,
    folder: str,
    columns: Sequence[str] = (),
    max_records_per_file: int | None = None,
    dialect: Dialect = Dialect(),
) -> int:
    """Export some or all columns of a table as CSV to a new directory and return the row count."""
    df = read_table(spark, table).select(*(columns or ["*"]))
    formatted_cols = {
        f.name: dialect.format(F.col(f.name), f.dataType) for f in df.schema
    }
    observation = Observation()
    df.withColumns(formatted_cols).observe(
        observation, F.count("*").alias("rows")
    ).write.options(
        **dialect.quoting,
        header=dialect.header,
        encoding=dialect.charset,
        nullValue=dialect.null_marker,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=max_records_per_file or 0,
    ).csv(
        folder
    )
    return observation.get["rows"]


def read_exported(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read exported files as strings ('' for empty fields) to verify what consumers will see."""
    reader = spark.read.schema(", ".join(f"`{name}` string" for name in columns))
    records = reader.options(**dialect.quoting).csv(
        folder,
        header=dialect.header,
        encoding=dialect.charset,
        multiLine=True,
        lineSep="\n",
    )
    return records.fillna("")
