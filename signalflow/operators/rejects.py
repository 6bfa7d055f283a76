"""Quarantine invalid records with a reject reason instead of failing the job."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def first_reject_reason(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first matching reject condition, or null if none matches."""
    return F.coalesce(*(F.when(failed, reason) for reason, failed in checks.items()))


def observe_counts(validated_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Observe the `read`, `accepted` and `rejected` row counts, available after the write."""
    observation = Observation()
    counts = [
        F.count("*").alias("read"),
        F.count(F.when(F.col("reason").isNull(), True)).alias("accepted"),
        F.count("reason").alias("rejected"),
    ]
    return validated_df.observe(observation, *counts), observation


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Keep the rows whose `reason` is null and drop that column."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def to_reject_struct(stage: str, key: Column, reason: Column, raw: Column) -> Column:
    """Build the shared (`stage`, `source_key`, `reason`, `raw`) struct; null without a reason."""
    reject = F.struct(
        F.lit(stage).alias("stage"),
        key.cast("string").alias("source_key"),
        reason.alias("reason"),
        raw.alias("raw"),
    )
    return F.when(reason.isNotNull(), reject)


def rejected(
    validated_df: DataFrame, stage: str, key: Column, raw: Column
) -> DataFrame:
    """Return the rows with a non-null `reason`, in the `to_reject_struct` schema."""
    reason = F.col("reason")
    rejects = validated_df.filter(reason.isNotNull()).select(
        to_reject_struct(stage, key, reason, raw)
    )
    return rejects.toDF("reject").select("reject.*")


def to_raw_json(columns: Iterable[str]) -> Column:
    """Serialize columns to JSON, as the raw payload for records that have no source text."""
    return F.to_json(F.struct(*columns), {"timeZone": "UTC"})
