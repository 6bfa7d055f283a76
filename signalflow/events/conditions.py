"""Null-safe predicates on event fields.

In SQL's three-valued logic, a predicate on a null value is null and so is its negation, which
drops events from both sides of a branch. Here such a predicate is false and its negation is true.
Combine predicates with `&`, `|` and `~`, and wrap any comparison, `rlike`, `contains` or `isin`
in `holds` to make it null-safe.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.sources.collection import Collection


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def is_present(field: str) -> Column:
    """Check whether the field is non-null; '' and 0 count as present."""
    return F.col(field).isNotNull()


def field_contains(value: Column | str, field: str) -> Column:
    """Check whether an array field contains the value."""
    return holds(F.array_contains(field, value))


def xor(left: Column, right: Column) -> Column:
    """Check whether exactly one of two conditions is true."""
    return holds(left) != holds(right)


def nand(left: Column, right: Column) -> Column:
    """Check whether at most one of two conditions is true."""
    return ~holds(left & right)


def route_events(
    events: DataFrame, branches: Mapping[str, Column], default: str
) -> DataFrame:
    """Add a `route` column with each event's first matching branch, or `default` if none match."""
    routes = (F.when(condition, name) for name, condition in branches.items())
    return events.withColumn("route", F.coalesce(*routes, F.lit(default)))


def write_routes(routed: DataFrame, target: str, label: str) -> None:
    """Append full events in one pass, partitioned by route. Idempotent per `label`."""
    Collection(routed.sparkSession, target, "route").append(routed, label)
