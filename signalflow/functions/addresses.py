"""Encode IP addresses as sortable keys.

A key is the IP version, `4` or `6`, followed by the address as 8 or 32 uppercase hex digits. Keys
sort in address order, IPv4 and IPv6 keys never interleave, and a key prefix identifies an aligned
address block.
"""

import ipaddress
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.plans.projection import compute_once, split_generated_code

_IPV4 = r"\A\d{1,3}+\.\d{1,3}+\.\d{1,3}+\.\d{1,3}+\z"

_GROUP = r"\p{XDigit}{1,4}"
_GROUPS = rf"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
_UNDER_EIGHT_GROUPS = r"(?!(?::*+\p{XDigit}++){8})"
_IPV6 = rf"\A(?:{_GROUP}(?::{_GROUP}){{7}}|{_UNDER_EIGHT_GROUPS}{_GROUPS}::{_GROUPS})\z"


def with_address_keys(df: DataFrame, **address_cols: str) -> DataFrame:
    """Add a sortable IPv4 or IPv6 key column for each `key_column="address_column"` argument.

    Any standard address notation is accepted; other values produce a null key.
    """
    key_exprs = []
    for key_col, address_col in address_cols.items():
        address = F.col(address_col)
        octets = F.col(key_col)
        parsed_octets = F.when(
            address.rlike(_IPV4), F.split(address, r"\.").cast("array<bigint>")
        )
        df = df.withColumn(key_col, parsed_octets)
        ipv4_key = F.when(F.array_max(octets) <= 255, _ipv4_key(octets))
        key_exprs.append(
            ipv4_key.when(address.rlike(_IPV6), _ipv6_key(address)).alias(key_col)
        )
    keyed_df = split_generated_code(compute_once(df, "_keys", F.struct(*key_exprs)))
    return keyed_df.withColumns(
        {name: F.col("_keys")[name] for name in address_cols}
    ).drop("_keys")


def in_networks(key: Column, cidrs: Iterable[str]) -> Column:
    """Check whether an address key is in any of the CIDR blocks. Returns null for a null key."""
    networks = map(ipaddress.ip_network, cidrs)
    conditions = [
        key.between(_literal_key(net[0]), _literal_key(net[-1])) for net in networks
    ]
    return reduce(or_, conditions, F.lit(False))


def _literal_key(address: ipaddress.IPv4Address | ipaddress.IPv6Address) -> str:
    return f"{address.version}{address.packed.hex().upper()}"


def _ipv4_key(octets: Column) -> Column:
    shifted = (F.shiftleft(octets[i], 24 - 8 * i) for i in range(4))
    return F.hex(sum(shifted, F.lit(4 << 32)))


def _ipv6_key(address: Column) -> Column:
    num_omitted_groups = 8 - F.regexp_count(address, F.lit(r"\p{XDigit}+"))
    expanded = F.replace(
        address, F.lit("::"), F.repeat(F.lit(":0:"), num_omitted_groups)
    )
    padded = F.regexp_replace(expanded, r":*(\p{XDigit}+):*", "000$1:")
    hex_digits = F.regexp_replace(padded, r"0*(\p{XDigit}{4}):", "$1")
    return F.concat(F.lit("6"), F.hex(F.unhex(hex_digits)))
