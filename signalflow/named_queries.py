"""Registry of the built-in queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalflow.bulk import queries as bulk
from signalflow.events import queries as events
from signalflow.flows import queries as flows
from signalflow.posts import queries as posts
from signalflow.profiles import queries as profiles
from signalflow.weblogs import queries as weblogs

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (posts, weblogs, events, flows, profiles, bulk)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query on the tables in `data_dir`."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; there are:\n{describe_queries()}"
        )
    return QUERIES[name](spark, data_dir)


def describe_queries() -> str:
    """List the name and description of each built-in query."""
    return "\n".join(f"{name:26}{query.__doc__}" for name, query in QUERIES.items())
