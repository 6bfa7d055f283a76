"""Aggregations over normalised or enriched flows for the traffic dashboard panels.

Addresses are compared as strings, null counters count as 0, and ties are broken by ascending value.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.functions.numbers import total
from signalflow.functions.sketches import estimate_distinct_count, distinct_sketch
from signalflow.operators import facets, timeseries
from signalflow.operators.facets import Breakdown
from signalflow.operators.maps import geohash_grid
from signalflow.operators.ranking import top_n

# Top-N limit for each field in the overview dashboard.
OVERVIEW_LIMITS = {
    "version": 5,
    "direction": 5,
    "flow_locality": 5,
    "host": 50,
    "src_addr": 50,
    "dst_addr": 50,
    "src_port_name": 50,
    "dst_port_name": 50,
    "autonomous_system": 50,
    "country": 50,
    "city": 50,
    "tos": 50,
    "vlan": 50,
    "tcp_flags_label": 255,
}
ENDPOINT_FIELDS = (
    "src_addr",
    "dst_addr",
    "src_port_name",
    "dst_port_name",
    "autonomous_system",
)
INTERFACES = ("input_snmp", "output_snmp")
TABLE_FIELDS = (*ENDPOINT_FIELDS, "protocol_name", "host")
COUNTED_FIELDS = (*ENDPOINT_FIELDS, "country", "city", "tcp_flags_label", "tos", "vlan")
CHARTED_FIELDS = (
    *OVERVIEW_LIMITS,
    *INTERFACES,
    "protocol_name",
    "ip_version",
    "src_as",
    "dst_as",
)
BREAKDOWNS = {
    "places": Breakdown("country", 10, "city", 10, "bytes"),
    "source_ports": Breakdown("src_addr", 10, "src_port_name", 10, "bytes"),
    "destination_ports": Breakdown("dst_addr", 10, "dst_port_name", 10, "bytes"),
    "protocols": Breakdown("ip_version", 5, "protocol_name", 50, "bytes"),
    "owners": Breakdown("dst_as", 50, "src_as", 50, "flows"),
}


def traffic_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for `bytes`, `packets` and `flows`."""
    return {"bytes": total("bytes"), "packets": total("packets"), "flows": F.count("*")}


def overview(flows: DataFrame) -> DataFrame:
    """Return the top values by bytes for each field in `OVERVIEW_LIMITS`."""
    return facets.top_terms(flows, OVERVIEW_LIMITS, bytes=total("bytes"))


def traffic_table(flows: DataFrame, n: int = 500) -> DataFrame:
    """Return traffic for the top `n` values by bytes of each of `TABLE_FIELDS`, plus totals."""
    ranked = facets.top_terms(
        flows, dict.fromkeys(TABLE_FIELDS, n), **traffic_aggregates()
    )
    return facets.with_totals_row(ranked)


def distinct_values(flows: DataFrame) -> DataFrame:
    """Return the exact distinct count for each field in `COUNTED_FIELDS`."""
    return facets.cardinality(flows, COUNTED_FIELDS)


def breakdowns(flows: DataFrame) -> DataFrame:
    """Return the top parent values and their top child values for each of `BREAKDOWNS`."""
    return facets.nested_top_terms(flows.withColumn("flows", F.lit(1)), BREAKDOWNS)


def exporter_interfaces(flows: DataFrame, n: int = 50) -> DataFrame:
    """Return the top `n` exporters, ingress interfaces and egress interfaces by flow count."""
    return facets.top_terms(
        flows, dict.fromkeys(("host", *INTERFACES), n), flows=F.count("*")
    )


def conversation_partners(
    flows: DataFrame, sources: int = 50, partners: int = 50
) -> DataFrame:
    """Return the top sources and the top destinations of each, both ranked by bytes."""
    measures = traffic_aggregates()
    pair_totals = facets.aggregate(flows.groupBy("src_addr", "dst_addr"), measures)
    breakdown = Breakdown("src_addr", sources, "dst_addr", partners, "bytes")
    return (
        facets.rank_nested(pair_totals, breakdown)
        .filter(F.col("dst_addr").isNotNull())
        .withColumnsRenamed({"parent_rank": "src_rank", "child_rank": "dst_rank"})
        .select("src_addr", "dst_addr", "src_rank", "dst_rank", *measures)
    )


def top_sources_by_peers(flows: DataFrame, n: int = 50) -> DataFrame:
    """Return the top sources by distinct destination count, which can indicate scanning.

    Only address pairs are shuffled to rank the sources. A second pass counts the ports and flows
    of the top `n` sources.
    """
    valid_flows = flows.dropna(subset=["src_addr", "dst_addr"])
    peer_counts = valid_flows.groupBy("src_addr").agg(
        F.count_distinct("dst_addr").alias("peers")
    )
    top_sources = top_n(peer_counts, n, [F.desc("peers"), "src_addr"], "src_rank")
    source_stats = (
        valid_flows.join(F.broadcast(top_sources), "src_addr")
        .groupBy("src_addr", "src_rank", "peers")
        .agg(F.count_distinct("dst_port").alias("ports"), F.count("*").alias("flows"))
    )
    return top_n(source_stats, n, ["src_rank"])


def approx_cardinality(flows: DataFrame) -> DataFrame:
    """Estimate distinct sources, destinations and pairs per exporter and overall (null host).

    Only HLL sketches are shuffled, and the overall row merges the per-exporter sketches.
    """
    metric_cols = {
        "sources": ["src_addr"],
        "destinations": ["dst_addr"],
        "pairs": ["src_addr", "dst_addr"],
    }
    sketches = [
        distinct_sketch(*columns).alias(name) for name, columns in metric_cols.items()
    ]
    by_exporter = flows.groupBy("host").agg(F.count("*").alias("flows"), *sketches)
    merged_estimates = [
        estimate_distinct_count(name).alias(name) for name in metric_cols
    ]
    overall = by_exporter.agg(total("flows").alias("flows"), *merged_estimates)
    estimates = by_exporter.withColumns(
        {name: F.hll_sketch_estimate(name) for name in metric_cols}
    )
    return estimates.unionByName(overall, allowMissingColumns=True)


def flow_histogram(
    flows: DataFrame, interval: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Count flows per NetFlow version and end-time bucket."""
    end_time = F.col("last_switched")
    return timeseries.date_histogram(
        flows, end_time, interval, ["version"], flows=F.count("*")
    )


def heat_map(flows: DataFrame, precision: int = 2) -> DataFrame:
    """Count flows by the geohash cell of their public endpoint."""
    return geohash_grid(
        flows, F.col("lat"), F.col("lon"), precision, flows=F.count("*")
    )


def rates(
    flows: DataFrame,
    fields: Sequence[str] = CHARTED_FIELDS,
    interval: timedelta = timedelta(hours=1),
    n: int = 10,
) -> DataFrame:
    """Return bytes, packets and flows per second, by arrival time, for each field's top values."""
    with_count = flows.withColumn("flows", F.lit(1))
    measures = ["bytes", "packets", "flows"]
    return timeseries.rate_series(
        with_count, F.col("received_at"), interval, fields, measures, n
    )
