"""Conform DataFrames to a declared schema without dropping rows that have invalid values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from signalflow.functions.numbers import parse_integer
from signalflow.functions.times import parse_time, utc_date

_TEXT = StringType()


def coerce(
    value: Column, target_type: DataType, source_type: DataType = _TEXT
) -> Column:
    """Cast a value (a string by default) to `target_type`, returning null if the cast fails."""
    match source_type, target_type:
        case StringType(), IntegralType():
            return parse_integer(value, target_type)
        case StringType(), TimestampType():
            return parse_time(value)
        case TimestampType(), DateType():
            return utc_date(value)
    return value.try_cast(target_type)


def conform(
    df: DataFrame, schema: str, source_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform to `schema`: cast existing columns, add missing ones as null and drop the rest.

    `source_cols` maps each renamed column to its source column or nested field.
    """
    paths = {name: name for name in df.columns} | dict(source_cols or {})

    def resolve(name: str, target_type: DataType) -> Column:
        if name not in paths:
            return F.lit(None).cast(target_type)
        return coerce(
            F.col(paths[name]), target_type, df.select(paths[name]).schema[0].dataType
        )

    fields = StructType.fromDDL(schema)
    return df.select(
        *(resolve(field.name, field.dataType).alias(field.name) for field in fields)
    )


def union_sources(sources: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames with different schemas, tagging each row with its source name."""
    tagged = [df.withColumn(source_column, F.lit(name)) for name, df in sources.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
