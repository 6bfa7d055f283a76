"""Optimiser and codegen barriers that keep long chains of projections fast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, that later filters won't re-evaluate.

    Predicate pushdown inlines a projected expression into the filter once per reference.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def split_generated_code(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without shuffling or changing the partitions.

    Spark fuses adjacent operators into one method, and the JVM does not JIT-compile methods over
    8,000 bytes, so they run several times slower. A no-op coalesce is never fused.
    """
    return df.coalesce(2**31 - 1)
