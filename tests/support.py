"""Helpers shared by the tests."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from signalflow.sources.catalog import SCHEMAS


class Interrupted(Exception):
    """Raised to simulate a job being killed."""


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples in column order or from dicts. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Create a DataFrame. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_parquet_file(directory, schema, rows):
    """Atomically add a Parquet file to a directory and return the directory path."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(directory.iterdir())):05d}.parquet"
    pq.write_table(make_arrow_table(schema, rows), directory / f"_{name}")
    (directory / f"_{name}").rename(directory / name)
    return str(directory)


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [row[1] for row in sorted_rows(df.select("place", function(df["value"])))]


def sorted_rows(result):
    """Return the rows of a DataFrame or an Arrow table as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(_to_tuples(table), key=_sort_key)


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    actual_counts, expected_counts = (
        Counter(map(_sort_key, _to_tuples(table))) for table in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra: {extra[:2]}\nmissing: {missing[:2]}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def partitioned_writes():
    """Capture the physical plans of DataFrames written with `partitionBy`."""
    original, plans = DataFrameWriter.partitionBy, []

    def capture_plan(writer, *columns):
        if columns:
            plans.append(physical_plan(writer._df))
        return original(writer, *columns)

    with patch.object(DataFrameWriter, "partitionBy", capture_plan):
        yield plans


@contextmanager
def failing_once(owner, method, after=0, completes=False):
    """Patch a method to raise `Interrupted` once, following `after` successful calls.

    If `completes` is true, the failing call runs the original method before raising.
    """
    original = getattr(owner, method)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) != after:
            return original(*args, **kwargs)
        if completes:
            original(*args, **kwargs)
        raise Interrupted

    with patch.object(owner, method, inject_failure):
        yield


def _to_tuples(table):
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(value):
    """Return a hashable sort key that orders nulls first."""
    if value is None:
        return ()
    if isinstance(value, float) and math.isnan(value):
        return (math.inf, "nan")
    if isinstance(value, dict):
        value = list(value.items())
    if isinstance(value, (list, tuple)):
        return (tuple(map(_sort_key, value)),)
    return (value.astimezone(UTC) if isinstance(value, datetime) else value,)
