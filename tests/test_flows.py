import re

from signalflow.flows.dashboards import top_sources_by_peers
from signalflow.flows.labels import Dictionaries, expand_tcp_flags, name_services
from signalflow.flows.networks import classify_locality, label_autonomous_systems
from signalflow.flows.normalization import (
    UNKNOWN_DIRECTION_TAG,
    UNKNOWN_FAMILY_TAG,
    normalize_flows,
)
from signalflow.operators.ip_ranges import RangeIndex
from tests.samples import RANGES
from tests.support import make_df, physical_plan, sorted_rows

ENDPOINTS_SCHEMA = "src_addr string, dst_addr string"
CONTACTS_SCHEMA = f"{ENDPOINTS_SCHEMA}, dst_port int"


def test_normalization_reads_version_specific_columns(spark):
    common_fields = {
        "ipv6_src_addr": "::2",
        "udp_dst_port": 53,
        "out_bytes": 9,
        "dst_vlan": 4,
    }
    records = [
        {"version": 5, "direction": 1, **common_fields},
        {"version": 9, "direction": 1, "ip_protocol_version": 6, **common_fields},
        {
            "version": 9,
            "direction": 7,
            "ipv4_dst_addr": "",
            "in_bytes": 0,
            **common_fields,
        },
        {"version": 9},
        {"version": 10, **common_fields},
    ]
    raw_df = make_df(
        spark, "flow_records", [{"flow_id": n, **row} for n, row in enumerate(records)]
    )
    columns = [
        "direction",
        "ip_version",
        "src_addr",
        "dst_port",
        "bytes",
        "vlan",
        "tags",
    ]
    assert sorted_rows(normalize_flows(raw_df).select("flow_id", *columns)) == [
        (0, "ingress", "IPv4", None, None, None, None, []),
        (1, "egress", "IPv6", "::2", 53, 9, 4, []),
        (2, "7", None, None, 53, 0, 4, [UNKNOWN_DIRECTION_TAG]),
        (
            3,
            None,
            None,
            None,
            None,
            None,
            None,
            [UNKNOWN_FAMILY_TAG, UNKNOWN_DIRECTION_TAG],
        ),
    ]


def test_service_names_are_looked_up_by_protocol_and_port(spark, either_join):
    labels = [
        ("protocol", 6, "TCP"),
        ("protocol", 0, "HOP"),
        ("tcp", 0, "zero"),
        ("udp", 1, "one"),
    ]
    cases = {
        (None, 0, 1): (None, None, None),
        (0, 0, 1): ("HOP", None, None),
        (6, 0, 1): ("TCP", "TCP/0 (zero)", "TCP/1"),
        (17, None, 1): ("UNKNOWN", None, "UNKNOWN/1 (one)"),
    }
    flows_df = make_df(spark, "protocol int, src_port int, dst_port int", cases)
    labelled_df = name_services(
        flows_df, Dictionaries.build(make_df(spark, "flow_labels", labels))
    )
    assert sorted_rows(labelled_df) == [
        (*flow, *names) for flow, names in cases.items()
    ]


def test_tcp_flags_outside_byte_range_get_numeric_labels(spark):
    flows_df = make_df(spark, "tcp_flags int", zip([None, -128, 0, 18, 257]))
    assert sorted_rows(expand_tcp_flags(flows_df)) == [
        (None, None, None),
        (-128, ["CWR"], "-128"),
        (0, [], "none"),
        (18, ["SYN", "ACK"], "SYN-ACK"),
        (257, ["FIN"], "257"),
    ]


def test_locality_at_cidr_block_boundaries(spark):
    private = [
        "0.0.0.0",
        "172.31.255.255",
        "239.255.255.255",
        "::",
        "0:0::1",
        "FDFF::",
        "febf::1",
    ]
    public = [
        "0.0.0.1",
        "172.32.0.0",
        "240.0.0.0",
        "::2",
        "a00::",
        "fec0::",
        "10.0.0.256",
        "",
    ]
    cases = {
        **dict.fromkeys(private, "private"),
        **dict.fromkeys(public, "public"),
        None: None,
    }
    flows_df = classify_locality(
        make_df(spark, ENDPOINTS_SCHEMA, [(None, address) for address in cases])
    )
    assert dict(sorted_rows(flows_df.select("dst_addr", "flow_locality"))) == cases


def test_autonomous_system_uses_public_source_even_if_unmatched(spark, either_join):
    as_label = "Arv Net (64500)"
    cases = {
        ("10.0.0.1", "10.0.0.2"): ("PRIVATE", "PRIVATE", None, None),
        ("10.0.0.1", "192.0.2.1"): ("PRIVATE", as_label, as_label, "Arvenia"),
        ("198.51.100.1", "192.0.2.1"): (None, as_label, None, None),
        ("2001:DB8:0::1", None): ("64501", None, "64501", "Belmara"),
    }
    range_index = RangeIndex.build(make_df(spark, "ip_ranges", RANGES))
    flows_df = label_autonomous_systems(
        classify_locality(make_df(spark, ENDPOINTS_SCHEMA, cases)), range_index
    )
    result_df = flows_df.select(
        "src_addr", "dst_addr", "src_as", "dst_as", "autonomous_system", "country"
    )
    assert sorted_rows(result_df) == [
        (*endpoints, *labels) for endpoints, labels in cases.items()
    ]


def test_ports_are_shuffled_only_for_top_sources(spark):
    flows_df = make_df(spark, CONTACTS_SCHEMA, [("a", "x", 1), ("b", "x", 2)])
    plan = physical_plan(top_sources_by_peers(flows_df, n=1))
    _, ranking_plan = plan.split("BroadcastExchange")
    assert "Expand" not in plan and "TakeOrderedAndProject(limit=1" in ranking_plan
    assert not re.search(r"Exchange.*dst_port", ranking_plan)


def test_top_sources_are_ordered_by_rank_with_duplicates_ties_and_nulls(spark):
    contacts = [
        *[("c", "x", 1)] * 2,
        *[("c", "y", 1), ("c", "c", 0), ("c", "x", None), ("c", None, 9)],
        *[("a", "x", None), ("a", "X", None)],
        *[("B", "x", 1), ("B", "", 2)],
        *[("", "x", port) for port in range(9)],
        *[(None, peer, 1) for peer in "wxyz"],
        ("d", None, 1),
    ]
    flows_df = make_df(spark, CONTACTS_SCHEMA, contacts)
    expected = [
        ("c", 1, 3, 2, 5),
        ("B", 2, 2, 2, 2),
        ("a", 3, 2, 0, 2),
        ("", 4, 1, 9, 9),
    ]
    for n in (0, 2, 50):
        assert top_sources_by_peers(flows_df, n).collect() == expected[:n]
    assert top_sources_by_peers(make_df(spark, CONTACTS_SCHEMA, [])).collect() == []
