"""Input tables and their schemas. Each is stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

_CUSTOM_FIELDS = (
    "struct<env string, roles array<string>, site struct<zone string, rack string>>"
)

SCHEMAS = {
    "post_files": "record_id bigint, layout string, file_name string, record binary",
    "post_messages": "msg_offset bigint, ts timestamp, payload string",
    "stored_posts": """
        unit_id string, gender string, tweet_text string, hashtags string, tweet_count string,
        tweet_location string, normalized_location string
    """,
    "written_locations": "location_id bigint, tweet_location string",
    "gazetteer": "place_name string, kind string, country string",
    "log_events": f"""
        event_id bigint, received_at timestamp, log_type string, message string,
        error_info struct<logged_at timestamp, client string, severity string, component string>,
        shipper struct<hostname string, file_path string, byte_offset string, sent_at string>,
        tags array<string>, host_meta {_CUSTOM_FIELDS}, input_meta {_CUSTOM_FIELDS}
    """,
    "agent_rules": "rule_id bigint, facet string, marker string, family_name string",
    "flow_records": """
        flow_id bigint, received_at timestamp, host string, version int,
        first_switched timestamp, last_switched timestamp, protocol int, tcp_flags int,
        src_tos int, input_snmp int, output_snmp int, direction int, ip_protocol_version int,
        ipv4_src_addr string, ipv4_dst_addr string, src_mask int, dst_mask int,
        ipv4_next_hop string, ipv6_src_addr string, ipv6_dst_addr string, ipv6_src_mask int,
        ipv6_dst_mask int, ipv6_next_hop string, l4_src_port int, l4_dst_port int,
        tcp_src_port int, tcp_dst_port int, udp_src_port int, udp_dst_port int,
        in_bytes bigint, in_pkts bigint, out_bytes bigint, out_pkts bigint,
        in_permanent_bytes bigint, in_permanent_pkts bigint, in_src_mac string,
        in_dst_mac string, out_src_mac string, out_dst_mac string, src_vlan int, dst_vlan int
    """,
    "ip_ranges": """
        range_id bigint, first_addr string, last_addr string, country string, city string,
        lat double, lon double, asn bigint, as_org string
    """,
    "flow_labels": "lookup string, code int, label_text string",
    "user_profiles": """
        profile_id bigint, handle string, display_name string, status string, tier string,
        followers int, balance decimal(18,2), verified boolean, joined_at timestamp,
        avatar binary, address struct<city string, street string, zip string>,
        links array<string>, topics array<string>,
        settings array<struct<map_key string, map_value string>>
    """,
    "profile_changes": """
        change_id bigint, profile_id bigint, write_time timestamp, op string, cell_name string,
        new_value string, delta bigint, ttl_seconds int, list_index int, map_key string,
        expected string
    """,
    "import_lines": "line_id bigint, dialect string, file_name string, line_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
