"""Run traffic panel queries on the stored collection of enriched flows."""

import inspect
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from signalflow.flows import dashboards, hosts
from signalflow.sources.collection import Collection

PANELS = {
    "overview": dashboards.overview,
    "traffic-table": dashboards.traffic_table,
    "distinct-values": dashboards.distinct_values,
    "estimated-distinct-values": dashboards.approx_cardinality,
    "breakdowns": dashboards.breakdowns,
    "exporters": dashboards.exporter_interfaces,
    "conversations": dashboards.conversation_partners,
    "sources-by-peers": dashboards.top_sources_by_peers,
    "histogram": dashboards.flow_histogram,
    "heat-map": dashboards.heat_map,
    "rates": dashboards.rates,
    "components": hosts.host_components,
    "centrality": hosts.host_rank,
}


def flow_panel(
    spark: SparkSession,
    collection: str,
    panel: str,
    start: datetime | None = None,
    end: datetime | None = None,
    interval: timedelta | None = None,
    size: int | None = None,
) -> DataFrame:
    """Compute a traffic panel over flows received from `start` (inclusive) to `end` (exclusive).

    Only the daily partitions in that range are read. `interval` is the bucket width for time
    series panels, and `size` is the top-N limit for single-level rankings.
    """
    if panel not in PANELS:
        raise ValueError(f"there is no panel {panel!r}; there are {', '.join(PANELS)}")
    panel_kwargs = {
        name: value for name, value in (("interval", interval), ("n", size)) if value
    }
    if panel_kwargs.keys() - inspect.signature(PANELS[panel]).parameters.keys():
        raise ValueError(f"the panel {panel!r} takes no such interval or size")
    flows = Collection(spark, collection).read_between("received_at", start, end)
    return PANELS[panel](flows, **panel_kwargs)
