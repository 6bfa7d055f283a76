"""Locality, geolocation and autonomous system (AS) lookups for normalised flow endpoints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.functions.addresses import in_networks, with_address_keys
from signalflow.operators.ip_ranges import RangeIndex

ENDPOINTS = ("src", "dst")

# Unspecified, private, loopback, link-local, multicast and broadcast CIDR blocks.
PRIVATE_NETWORKS = (
    "0.0.0.0/32",
    "10.0.0.0/8",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.168.0.0/16",
    "224.0.0.0/4",
    "255.255.255.255/32",
    "::/128",
    "::1/128",
    "fc00::/7",
    "fe80::/10",
    "ff00::/8",
)


def classify_locality(
    flows: DataFrame, private: Sequence[str] = PRIVATE_NETWORKS
) -> DataFrame:
    """Classify each flow and its endpoints as `private` or `public`.

    A flow is public if either endpoint is. Invalid addresses are treated as public, and null
    addresses have null locality. The parsed addresses are kept in `src_key` and `dst_key`.
    """

    def classify_endpoint(side: str) -> Column:
        is_private = in_networks(F.col(f"{side}_key"), private)
        return F.when(is_private, "private").when(
            F.col(f"{side}_addr").isNotNull(), "public"
        )

    keyed = with_address_keys(flows, src_key="src_addr", dst_key="dst_addr")
    classified = keyed.withColumns(
        {f"{side}_locality": classify_endpoint(side) for side in ENDPOINTS}
    )
    # 'public' sorts after 'private', and greatest skips nulls.
    return classified.withColumn(
        "flow_locality", F.greatest("src_locality", "dst_locality")
    )


def label_autonomous_systems(classified: DataFrame, ranges: RangeIndex) -> DataFrame:
    """Add each endpoint's IP range (`<side>_geo`) and AS label (`<side>_as`) to classified flows.

    The flow-level `autonomous_system`, `country`, `city`, `lat` and `lon` come from the source
    if it is public, and otherwise from the destination if that is public.
    """
    public_keys = {
        f"{side}_geo": F.when(
            F.col(f"{side}_locality") == "public", F.col(f"{side}_key")
        )
        for side in ENDPOINTS
    }
    flows = ranges.locate_all(classified, public_keys)
    for side in ENDPOINTS:
        private = F.when(F.col(f"{side}_locality") == "private", "PRIVATE")
        flows = flows.withColumn(
            f"{side}_as",
            private.otherwise(_autonomous_system_label(F.col(f"{side}_geo"))),
        )
    flow_geo = _public_endpoint_field("geo")
    geo_cols = {name: flow_geo[name] for name in ("country", "city", "lat", "lon")}
    return flows.withColumns(
        {"autonomous_system": _autonomous_system_label(flow_geo), **geo_cols}
    )


def locate_flows(classified: DataFrame, ranges: RangeIndex) -> DataFrame:
    """Add only the flow-level `lat` and `lon`, which takes one lookup instead of two."""
    located = ranges.locate(classified, _public_endpoint_field("key"), "_geo")
    return located.select(*classified.columns, "_geo.lat", "_geo.lon")


def _public_endpoint_field(field: str) -> Column:
    src_if_public = F.when(F.col("src_locality") == "public", F.col(f"src_{field}"))
    return src_if_public.when(F.col("dst_locality") == "public", F.col(f"dst_{field}"))


def _autonomous_system_label(geo: Column) -> Column:
    as_org = geo["as_org"]
    asn = geo["asn"].cast("string")
    return F.coalesce(F.concat(as_org, F.lit(" ("), asn, F.lit(")")), as_org, asn)
