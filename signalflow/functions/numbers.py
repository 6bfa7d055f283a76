"""Strict numeric parsing. Invalid or out-of-range values return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType


def parse_integer(
    text: Column, data_type: DataType | str = "bigint", trim: bool = True
) -> Column:
    """Parse optionally signed ASCII digits as an integer. `trim` allows surrounding whitespace."""
    padding = r"\s*" if trim else ""
    return F.when(
        text.rlike(rf"\A{padding}[+-]?[0-9]+{padding}\z"), text.try_cast(data_type)
    )


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a plain decimal, returning null unless it fits `data_type` without rounding."""
    fractional_part = rf"(?:\.[0-9]{{0,{data_type.scale}}})?"
    integer_part = f"[0-9]{{0,{max(data_type.precision - data_type.scale, 1)}}}"
    pattern = rf"\A[+-]?(?=\.?[0-9]){integer_part}{fractional_part}\z"
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
