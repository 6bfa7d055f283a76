"""Geospatial aggregation over geohash grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.functions.geo import geohash, grid_cell, is_valid_point
from signalflow.operators.facets import aggregate


def geohash_grid(
    df: DataFrame, lat: Column, lon: Column, precision: int, **measures: Column
) -> DataFrame:
    """Aggregate the measures per `geohash` cell, dropping rows without valid coordinates.

    Rows are grouped by integer grid indices, so geohash strings are only encoded after aggregation.
    """
    row, column = grid_cell(lat, lon, precision)
    grouped = df.filter(is_valid_point(lat, lon)).groupBy(
        row.alias("_row"), column.alias("_column")
    )
    geohash_expr = geohash(F.col("_row"), F.col("_column"), precision)
    return aggregate(grouped, measures).select(geohash_expr.alias("geohash"), *measures)
