"""Human-readable labels for the protocol, ports and TCP flags of normalised flows."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.plans.lookups import Lookup

UNKNOWN_PROTOCOL = "UNKNOWN"

# Service dictionary name by IANA protocol number, for protocols that use ports.
PORT_DICTIONARIES = {6: "tcp", 17: "udp", 33: "dccp", 132: "sctp"}

# TCP header flags, least significant bit first.
TCP_FLAGS = ["FIN", "SYN", "RST", "PSH", "ACK", "URG", "ECE", "CWR"]


@dataclass(frozen=True)
class Dictionaries:
    """Named code-to-label dictionaries, stored in one lookup table shared by all joins."""

    entries: Lookup

    @classmethod
    def build(cls, labels: DataFrame) -> Self:
        """Build from a table with one `label_text` per dictionary name (`lookup`) and `code`."""
        entries = Lookup.measured(labels.select("lookup", "code", "label_text"))
        return cls(entries.renamed("_dictionary", "_code", "_label"))

    def translate(
        self, df: DataFrame, dictionary: Column, code_col: str, output_col: str
    ) -> DataFrame:
        """Add `output_col`, the label for `code_col` in each row's dictionary (null if absent)."""
        join_keys = {"_dictionary": dictionary, "_code": F.col(code_col)}
        labelled = self.entries.join_onto(df.withColumns(join_keys), list(join_keys))
        return labelled.select(*df.columns, F.col("_label").alias(output_col))


def name_services(flows: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add `protocol_name` and port names like `TCP/22 (ssh)`, or `TCP/22` for an unknown service.

    Port names are null for protocols that do not use ports.
    """
    protocol = F.col("protocol")
    port_dict = F.coalesce(
        *(F.when(protocol == n, name) for n, name in PORT_DICTIONARIES.items())
    )
    fallback_name = F.when(protocol.isNotNull(), UNKNOWN_PROTOCOL)
    flows = dictionaries.translate(
        flows, F.lit("protocol"), "protocol", "protocol_name"
    )
    flows = flows.withColumn(
        "protocol_name", F.coalesce("protocol_name", fallback_name)
    )
    for port in ("src_port", "dst_port"):
        name_col = f"{port}_name"
        suffix = F.coalesce(F.concat(F.lit(" ("), name_col, F.lit(")")), F.lit(""))
        name = F.when(
            port_dict.isNotNull(), F.concat("protocol_name", F.lit("/"), port, suffix)
        )
        flows = dictionaries.translate(flows, port_dict, port, name_col).withColumn(
            name_col, name
        )
    return flows


def expand_tcp_flags(flows: DataFrame) -> DataFrame:
    """Decode the flags bitmask into a `tcp_flag_tags` array and a `tcp_flags_label` like `SYN-ACK`.

    The label is `none` for 0, and the raw number for values outside the 8-bit range.
    """
    flags = F.col("tcp_flags")
    flag_names = [
        F.when(flags.bitwiseAND(1 << bit) != 0, name).otherwise("")
        for bit, name in enumerate(TCP_FLAGS)
    ]
    tags = F.array_remove(F.array(*flag_names), "")
    label = F.when(flags == 0, "none").when(
        flags.between(1, 255), F.array_join(tags, "-")
    )
    return flows.withColumns(
        {
            "tcp_flag_tags": F.when(flags.isNotNull(), tags),
            "tcp_flags_label": label.otherwise(flags.cast("string")),
        }
    )
