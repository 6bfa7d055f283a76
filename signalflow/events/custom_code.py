"""Apply user-defined transformations to events.

Functions that build column expressions run in the JVM. The `_in_pandas` variants take plain
Python for logic that column expressions cannot express, and receive events in Arrow batches.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from signalflow.events.fields import field_type, set_field


def map_events(
    events: DataFrame, func: Callable[[DataFrame], Column], log_type: str, target: str
) -> DataFrame:
    """Compute the `target` field for events of `log_type`; other events keep their value."""
    value = F.when(F.col("log_type") == log_type, func(events))
    field_exists = field_type(events, target) is not None
    return set_field(
        events, target, value.otherwise(F.col(target)) if field_exists else value
    )


def map_events_in_pandas(
    events: DataFrame,
    func: Callable[[pd.DataFrame], pd.Series],
    log_type: str,
    target: str,
    target_type: str,
) -> DataFrame:
    """Like `map_events`, but `func` maps a pandas batch to a Series with the same index."""

    # Spark evaluates a UDF for every row, even inside a conditional, so filter the batch here.
    @F.pandas_udf(target_type)
    def map_batch(batch: pd.DataFrame) -> pd.Series:
        matching = batch[batch["log_type"] == log_type]
        values = func(matching) if len(matching) else pd.Series()
        return values.astype(object).reindex(batch.index)

    return map_events(
        events, lambda df: map_batch(F.struct(*df.columns)), log_type, target
    )


def flat_map_events(
    events: DataFrame, func: Callable[[DataFrame], Column], schema: str
) -> DataFrame:
    """Explode the array of structs from `func` into rows; a null or empty array drops the event."""
    return events.select(
        F.inline(func(events).cast(ArrayType(StructType.fromDDL(schema))))
    )


def flat_map_events_in_pandas(
    events: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Like `flat_map_events`, but `func` maps a pandas batch to any number of rows."""
    return events.mapInPandas(lambda batches: map(func, batches), schema)
