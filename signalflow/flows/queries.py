"""Entry points that run the flow jobs and dashboard panels on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalflow.flows import dashboards, hosts, labels, networks, normalization, streams
from signalflow.flows.enrichment import enrich
from signalflow.functions.addresses import with_address_keys
from signalflow.operators.ip_ranges import RangeIndex
from signalflow.plans.lineage import materialize, scratch_folder
from signalflow.sources.catalog import load, table_path
from signalflow.sources.tables import read_table
from signalflow.streaming.runner import StreamSettings

_SERVICE_NAMES = ["protocol_name", "src_port_name", "dst_port_name"]
_OWNERS_AND_PLACE = ["src_as", "dst_as", "autonomous_system", "country", "city"]


def normalize_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the fields that differ between version 5 and 9 records to a common schema."""
    return _load_flows(spark, data_dir).drop(*normalization.PASSTHROUGH_COLUMNS)


def name_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the protocol and port names of each flow."""
    labelled = labels.name_services(
        _load_flows(spark, data_dir), _load_dictionaries(spark, data_dir)
    )
    return labelled.select("flow_id", *_SERVICE_NAMES)


def expand_tcp_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's TCP flags into an array and a label."""
    expanded = labels.expand_tcp_flags(load(spark, data_dir, "flow_records"))
    return expanded.select("flow_id", "tcp_flag_tags", "tcp_flags_label")


def classify_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flow and its endpoints as private or public."""
    classified = networks.classify_locality(_load_flows(spark, data_dir))
    return classified.select("flow_id", "src_locality", "dst_locality", "flow_locality")


def geolocate_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the IP range, geolocation and autonomous system of each distinct address."""
    addr_array = F.array(
        "ipv4_src_addr", "ipv4_dst_addr", "ipv6_src_addr", "ipv6_dst_addr"
    )
    records = load(spark, data_dir, "flow_records")
    addresses = records.select(F.explode(addr_array).alias("addr")).dropna().distinct()
    keyed = with_address_keys(addresses, key="addr")
    return (
        _load_ip_ranges(spark, data_dir)
        .locate(keyed, F.col("key"), "geo")
        .select("addr", "geo.*")
    )


def label_autonomous_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's source and destination AS, and the geolocation of its public endpoint."""
    classified = networks.classify_locality(_load_flows(spark, data_dir))
    labelled = networks.label_autonomous_systems(
        classified, _load_ip_ranges(spark, data_dir)
    )
    return labelled.select("flow_id", *_OWNERS_AND_PLACE, "lat", "lon")


def enrich_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment stream to completion and return the flow collection's main columns."""
    out_dir = scratch_folder(spark, "flows")
    inputs = [
        table_path(data_dir, name)
        for name in ("flow_records", "flow_labels", "ip_ranges")
    ]
    settings = StreamSettings(f"{out_dir}/checkpoint")
    streams.enrich_flows(
        spark, *inputs, f"{out_dir}/flows", f"{out_dir}/quarantine", settings
    )
    return read_table(spark, f"{out_dir}/flows").select(
        *("flow_id", "index_day", "host", "version", "direction", "ip_version"),
        *("src_addr", "dst_addr", "bytes", "packets", "tags"),
        *_SERVICE_NAMES,
        "flow_locality",
        *_OWNERS_AND_PLACE,
        "tcp_flags_label",
    )


def stream_flow_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traffic stream to completion and return the five-minute totals per exporter."""
    out_dir = scratch_folder(spark, "traffic")
    source = table_path(data_dir, "flow_records")
    streams.keep_flow_traffic(
        spark, source, f"{out_dir}/totals", StreamSettings(f"{out_dir}/checkpoint")
    )
    return read_table(spark, f"{out_dir}/totals")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top values by bytes for the fourteen overview dashboard fields."""
    return dashboards.overview(_load_enriched_flows(spark, data_dir))


def traffic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bytes, packets and flows for seven fields' top 500 values by bytes, plus totals."""
    return dashboards.traffic_table(_load_enriched_flows(spark, data_dir))


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts for ten fields."""
    return dashboards.distinct_values(_load_enriched_flows(spark, data_dir))


def nested_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two-level breakdowns by location, port, protocol and autonomous system."""
    return dashboards.breakdowns(_load_enriched_flows(spark, data_dir))


def rate_series_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic rates in hourly buckets for the top ten values of every charted field."""
    required_cols = ["received_at", "bytes", "packets", *dashboards.CHARTED_FIELDS]
    return dashboards.rates(
        materialize(_load_enriched_flows(spark, data_dir).select(*required_cols))
    )


def rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic rates in hourly buckets for the top ten sources."""
    rates = dashboards.rates(_load_flows(spark, data_dir), ["src_addr"])
    return rates.drop("facet").withColumnRenamed("term", "src_addr")


def exporter_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 exporters, ingress interfaces and egress interfaces by flow count."""
    return dashboards.exporter_interfaces(_load_flows(spark, data_dir))


def conversation_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 sources and the top 50 destinations of each, both ranked by bytes."""
    return dashboards.conversation_partners(_load_flows(spark, data_dir))


def top_sources_by_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 sources by distinct destination count."""
    return dashboards.top_sources_by_peers(_load_flows(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct address and address pair counts per exporter and overall."""
    return dashboards.approx_cardinality(_load_flows(spark, data_dir))


def flow_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per second and NetFlow version."""
    return dashboards.flow_histogram(_load_flows(spark, data_dir))


def flow_geohash_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per two-character geohash."""
    classified = networks.classify_locality(_load_flows(spark, data_dir))
    return dashboards.heat_map(
        networks.locate_flows(classified, _load_ip_ranges(spark, data_dir))
    )


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component that each address belongs to."""
    return hosts.host_components(_load_flows(spark, data_dir))


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each address after ten iterations."""
    return hosts.host_rank(_load_flows(spark, data_dir))


def cluster_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each source address to the nearest of up to eight k-means behaviour clusters."""
    source = table_path(data_dir, "flow_records")
    return hosts.cluster_hosts(spark, source, scratch_folder(spark, "centres"))


def _load_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalization.normalize_flows(load(spark, data_dir, "flow_records"))


def _load_enriched_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = _load_flows(spark, data_dir)
    return enrich(
        flows, _load_dictionaries(spark, data_dir), _load_ip_ranges(spark, data_dir)
    )


def _load_dictionaries(spark: SparkSession, data_dir: str) -> labels.Dictionaries:
    return labels.Dictionaries.build(load(spark, data_dir, "flow_labels"))


def _load_ip_ranges(spark: SparkSession, data_dir: str) -> RangeIndex:
    return RangeIndex.build(load(spark, data_dir, "ip_ranges"))
