"""Search documents by keyword, id, range and field presence, without relevance scoring."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.functions.text import words
from signalflow.operators.ranking import top_n
from signalflow.plans.lookups import Lookup


def has_any_word(text: Column, query: str) -> Column:
    """Check whether `text` contains any word in `query`, ignoring case; false for null."""
    return F.arrays_overlap(words(text), words(F.lit(query)))


def mark_listed(df: DataFrame, ids: DataFrame, output_col: str) -> DataFrame:
    """Flag the rows whose key appears in `ids`, a DataFrame of distinct keys of any size."""
    id_lookup = Lookup.measured(ids.withColumn(output_col, F.lit(True)))
    return id_lookup.join_onto(df, ids.columns).fillna({output_col: False})


def match_all(
    df: DataFrame, conditions: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Emit each row once per matching condition, named in `output_col`, in a single pass."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return df.withColumn(output_col, F.explode(names)).filter(
        F.col(output_col).isNotNull()
    )


def discover(
    df: DataFrame,
    order: Sequence[str],
    n: int,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the latest `n` rows in the time range [`start`, `end`), numbered in `row_no`.

    `order` lists the timestamp column followed by any tiebreakers, all sorted descending.
    """
    timestamp = F.col(order[0])
    rows = df.filter(timestamp.isNotNull())
    if start:
        rows = rows.filter(timestamp >= start)
    if end:
        rows = rows.filter(timestamp < end)
    return top_n(rows, n, [F.desc(name) for name in order], "row_no")
