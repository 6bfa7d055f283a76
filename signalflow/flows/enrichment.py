"""Enrich normalised flows into the full data model used for storage and dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalflow.flows.labels import Dictionaries, expand_tcp_flags, name_services
from signalflow.flows.networks import classify_locality, label_autonomous_systems
from signalflow.operators.ip_ranges import RangeIndex
from signalflow.plans.projection import split_generated_code

_INPUT_COLUMNS = [
    "src_addr",
    "dst_addr",
    "src_port",
    "dst_port",
    "protocol",
    "tcp_flags",
]


def enrich(
    flows: DataFrame, dictionaries: Dictionaries, ranges: RangeIndex
) -> DataFrame:
    """Add service names, locality, geolocation, autonomous systems and TCP flag labels.

    Lookups never drop or duplicate flows, and avoid shuffling them if the table can be broadcast.
    """
    return (
        flows.transform(classify_locality)
        .transform(label_autonomous_systems, ranges)
        .transform(name_services, dictionaries)
        .transform(expand_tcp_flags)
        .drop("src_key", "dst_key")
        .transform(split_generated_code)
    )


def enrich_all_columns(
    flows: DataFrame, dictionaries: Dictionaries, ranges: RangeIndex
) -> DataFrame:
    """Apply `enrich`, optimised for jobs that keep every column.

    Passthrough columns are packed into one struct, which is cheaper to copy but prevents column
    pruning at the scan.
    """
    packed = flows.select(
        *_INPUT_COLUMNS,
        F.struct(*flows.drop(*_INPUT_COLUMNS).columns).alias("_carried")
    )
    return (
        enrich(packed, dictionaries, ranges).select("_carried.*", "*").drop("_carried")
    )
