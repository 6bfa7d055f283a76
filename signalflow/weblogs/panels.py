"""Web dashboard queries over the stored collections of enriched requests and server errors."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.sources.collection import Collection
from signalflow.weblogs import dashboards


@dataclass(frozen=True)
class View:
    """Dashboard time range (`start` inclusive, `end` exclusive), bucket width and panel sizes."""

    start: datetime | None = None
    end: datetime | None = None
    interval: timedelta = timedelta(hours=1)
    terms: int = 5
    details: int = 5
    recent: int = 500
    map_precision: int = 3


REQUEST_PANELS: dict[str, Callable[[DataFrame, View], DataFrame]] = {
    "response-codes": lambda df, v: dashboards.response_codes_over_time(
        df, v.interval, v.terms
    ),
    "recent-requests": lambda df, v: dashboards.recent_requests(df, v.recent),
    "top-urls": lambda df, v: dashboards.top_url_statuses(df, v.terms, v.details),
    "browsers-and-systems": lambda df, v: dashboards.visitor_breakdown(
        df, v.terms, v.details
    ),
    "visitor-map": lambda df, v: dashboards.visitor_map(
        df, v.map_precision, exact=True
    ),
}
ERROR_PANELS: dict[str, Callable[[DataFrame, View], DataFrame]] = {
    "error-levels": lambda df, v: dashboards.error_levels_over_time(
        df, v.interval, v.terms
    ),
    "recent-errors": lambda df, v: dashboards.recent_errors(df, v.recent),
}
PANELS = REQUEST_PANELS | ERROR_PANELS

_PANEL_COLUMN_TYPES = {
    "panel_time": "timestamp",
    "term": "string",
    "detail": "string",
    "amount": "bigint",
}


def web_panel(
    spark: SparkSession, collection: str, panel: str, view: View = View()
) -> DataFrame:
    """Compute one web panel from stored requests or errors, reading only the view's partitions."""
    if panel not in PANELS:
        raise ValueError(f"there is no panel {panel!r}; there are {', '.join(PANELS)}")
    time_column = "error_info.logged_at" if panel in ERROR_PANELS else "ts"
    df = Collection(spark, collection).read_between(time_column, view.start, view.end)
    return PANELS[panel](df, view)


def web_dashboard(
    spark: SparkSession, requests: str, errors: str, view: View = View()
) -> DataFrame:
    """Compute the web dashboard from stored requests and errors, with panels in a common schema."""

    def project_panel(
        collection: str, panel: str, label: Column | str, *columns: str | None
    ) -> DataFrame:
        values = (F.col(column) if column else F.lit(None) for column in columns)
        typed_columns = (
            value.cast(_PANEL_COLUMN_TYPES[target]).alias(target)
            for value, target in zip(values, _PANEL_COLUMN_TYPES)
        )
        return web_panel(spark, collection, panel, view).select(
            F.lit(label).alias("panel"), *typed_columns
        )

    code_columns = "bucket_start", "response_code", None, "requests"
    version_columns = None, "family_name", "major", "major_visitors"
    panels = [
        project_panel(requests, "response-codes", "codes", *code_columns),
        project_panel(
            errors, "error-levels", "levels", "bucket_start", "severity", None, "errors"
        ),
        project_panel(
            requests, "top-urls", "urls", None, "url", "response_code", "requests"
        ),
        project_panel(
            requests, "browsers-and-systems", F.col("facet"), *version_columns
        ),
        project_panel(
            requests, "visitor-map", "map", None, "geohash", None, "visitors"
        ),
        project_panel(
            errors,
            "recent-errors",
            "errors",
            "logged_at",
            "client",
            "message",
            "row_no",
        ),
    ]
    return reduce(DataFrame.union, panels)
