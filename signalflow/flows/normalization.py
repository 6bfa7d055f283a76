"""Normalise NetFlow version 5 and version 9 records to a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORTED_VERSIONS = (5, 9)

# Tags for version 9 flows whose address family or direction cannot be determined.
UNKNOWN_FAMILY_TAG = "__netflow_ip_version_not_recognized"
UNKNOWN_DIRECTION_TAG = "__netflow_direction_not_recognized"

# The (IPv4, IPv6) source columns for each address field.
FIELDS_BY_IP_FAMILY = {
    "src_addr": ("ipv4_src_addr", "ipv6_src_addr"),
    "dst_addr": ("ipv4_dst_addr", "ipv6_dst_addr"),
    "src_mask_len": ("src_mask", "ipv6_src_mask"),
    "dst_mask_len": ("dst_mask", "ipv6_dst_mask"),
    "next_hop": ("ipv4_next_hop", "ipv6_next_hop"),
}

# Columns that exporters may use for each field, in priority order. Version 5 has only the first.
COALESCED_FIELDS = {
    "src_port": ("l4_src_port", "tcp_src_port", "udp_src_port"),
    "dst_port": ("l4_dst_port", "tcp_dst_port", "udp_dst_port"),
    "bytes": ("in_bytes", "out_bytes", "in_permanent_bytes"),
    "packets": ("in_pkts", "out_pkts", "in_permanent_pkts"),
}
VERSION_9_FIELDS = {
    "src_mac": ("in_src_mac", "out_src_mac"),
    "dst_mac": ("in_dst_mac", "out_dst_mac"),
    "vlan": ("src_vlan", "dst_vlan"),
}

# Columns with the same meaning in both versions.
PASSTHROUGH_COLUMNS = [
    "received_at",
    "host",
    "first_switched",
    "last_switched",
    "protocol",
    "tcp_flags",
    "input_snmp",
    "output_snmp",
]


def is_supported_version() -> Column:
    """Return a predicate matching records whose NetFlow version can be normalised."""
    return F.col("version").isin(*SUPPORTED_VERSIONS)


def normalize_flows(records: DataFrame) -> DataFrame:
    """Filter records to supported versions and apply `select_common_fields`."""
    return select_common_fields(records.filter(is_supported_version()))


def select_common_fields(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `flow_id`, the normalised fields, `PASSTHROUGH_COLUMNS` and any `extra_cols`."""
    is_v9 = F.col("version") == 9
    is_ipv4 = ~is_v9 | _has_ip_version(4)
    is_ipv6 = _has_ip_version(6)
    direction = F.col("direction")
    known_direction = F.when(~is_v9 | (direction == 0), "ingress").when(
        direction == 1, "egress"
    )
    ip_version = F.when(is_v9, F.col("ip_protocol_version")).otherwise(4)

    fields = {
        "version": F.concat(F.lit("Netflow v"), "version"),
        "direction": known_direction.otherwise(direction.cast("string")),
        "ip_version": F.concat(F.lit("IPv"), ip_version),
    }
    for name, (ipv4_col, ipv6_col) in FIELDS_BY_IP_FAMILY.items():
        fields[name] = F.when(is_ipv4, F.col(ipv4_col)).when(is_ipv6, F.col(ipv6_col))
    for name, (primary_col, *fallback_cols) in COALESCED_FIELDS.items():
        fields[name] = F.coalesce(
            primary_col, F.when(is_v9, F.coalesce(*fallback_cols))
        )
    for name, source_cols in VERSION_9_FIELDS.items():
        fields[name] = F.when(is_v9, F.coalesce(*source_cols))
    fields["tos"] = F.col("src_tos")
    fields["tags"] = F.concat(
        _tag_unless(is_ipv4 | is_ipv6, UNKNOWN_FAMILY_TAG),
        _tag_unless(known_direction.isNotNull(), UNKNOWN_DIRECTION_TAG),
    )
    return records.withColumns(fields).select(
        "flow_id", *fields, *PASSTHROUGH_COLUMNS, *extra_cols
    )


def _has_ip_version(version: int) -> Column:
    address = F.coalesce(f"ipv{version}_src_addr", f"ipv{version}_dst_addr")
    return address.isNotNull() | F.col("ip_protocol_version").eqNullSafe(version)


def _tag_unless(condition: Column, tag: str) -> Column:
    return F.when(condition, F.array()).otherwise(F.array(F.lit(tag)))
