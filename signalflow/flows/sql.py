"""Independent DuckDB SQL reference implementations used to cross-check the flow queries."""

from signalflow.functions.sql import (
    address_ranges,
    floor_time,
    geohashes,
    sortable_address,
    utc_date,
)

_TRAFFIC = """coalesce(sum(bytes), 0)::BIGINT AS bytes,
    coalesce(sum(packets), 0)::BIGINT AS packets, count(*) AS flows"""

NORMALIZE_FLOWS = """
SELECT flow_id, 'Netflow v5' AS version, 'ingress' AS direction, 'IPv4' AS ip_version,
    ipv4_src_addr AS src_addr, ipv4_dst_addr AS dst_addr, src_mask AS src_mask_len,
    dst_mask AS dst_mask_len, ipv4_next_hop AS next_hop, l4_src_port AS src_port,
    l4_dst_port AS dst_port, in_bytes AS bytes, in_pkts AS packets, NULL::VARCHAR AS src_mac,
    NULL::VARCHAR AS dst_mac, NULL::INTEGER AS vlan, src_tos AS tos, []::VARCHAR[] AS tags
FROM flow_records WHERE version = 5
UNION ALL
SELECT flow_id, 'Netflow v9',
    CASE direction WHEN 0 THEN 'ingress' WHEN 1 THEN 'egress' ELSE direction::VARCHAR END,
    'IPv' || ip_protocol_version,
    [ipv4_src_addr, ipv6_src_addr][side], [ipv4_dst_addr, ipv6_dst_addr][side],
    [src_mask, ipv6_src_mask][side], [dst_mask, ipv6_dst_mask][side],
    [ipv4_next_hop, ipv6_next_hop][side],
    coalesce(l4_src_port, tcp_src_port, udp_src_port),
    coalesce(l4_dst_port, tcp_dst_port, udp_dst_port),
    coalesce(in_bytes, out_bytes, in_permanent_bytes),
    coalesce(in_pkts, out_pkts, in_permanent_pkts),
    coalesce(in_src_mac, out_src_mac), coalesce(in_dst_mac, out_dst_mac),
    coalesce(src_vlan, dst_vlan), src_tos,
    if(side IS NULL, ['__netflow_ip_version_not_recognized'], [])
        || if(direction IN (0, 1), [], ['__netflow_direction_not_recognized'])
FROM (
    SELECT *, CASE
        WHEN coalesce(ipv4_src_addr, ipv4_dst_addr) IS NOT NULL OR ip_protocol_version = 4 THEN 1
        WHEN coalesce(ipv6_src_addr, ipv6_dst_addr) IS NOT NULL OR ip_protocol_version = 6 THEN 2
        END AS side
    FROM flow_records WHERE version = 9)"""

_FLOWS = f"""
SELECT flows.*, received_at, host, last_switched, protocol, input_snmp, output_snmp
FROM ({NORMALIZE_FLOWS}) AS flows JOIN flow_records USING (flow_id)"""

NAME_SERVICES = f"""
WITH named AS (
    SELECT flows.*, if(protocol IS NULL, NULL, coalesce(label_text, 'UNKNOWN')) AS protocol_name,
        CASE protocol WHEN 6 THEN 'tcp' WHEN 17 THEN 'udp' WHEN 33 THEN 'dccp'
            WHEN 132 THEN 'sctp' END AS services
    FROM ({_FLOWS}) AS flows LEFT JOIN flow_labels ON lookup = 'protocol' AND code = protocol
)
SELECT flow_id, protocol_name,
    if(services IS NULL, NULL, protocol_name || '/' || src_port
        || coalesce(' (' || src.label_text || ')', '')) AS src_port_name,
    if(services IS NULL, NULL, protocol_name || '/' || dst_port
        || coalesce(' (' || dst.label_text || ')', '')) AS dst_port_name
FROM named
LEFT JOIN flow_labels AS src ON src.lookup = services AND src.code = src_port
LEFT JOIN flow_labels AS dst ON dst.lookup = services AND dst.code = dst_port"""

EXPAND_TCP_FLAGS = """
SELECT flow_id, if(tcp_flags IS NULL, NULL, list_filter(
        ['FIN', 'SYN', 'RST', 'PSH', 'ACK', 'URG', 'ECE', 'CWR'],
        lambda name, place: (tcp_flags >> (place - 1)) & 1 = 1)) AS tcp_flag_tags,
    CASE WHEN tcp_flags = 0 THEN 'none'
        WHEN tcp_flags BETWEEN 1 AND 255 THEN array_to_string(tcp_flag_tags, '-')
        ELSE tcp_flags::VARCHAR END AS tcp_flags_label
FROM flow_records"""

_ADDRESSES = """
SELECT DISTINCT unnest([ipv4_src_addr, ipv4_dst_addr, ipv6_src_addr, ipv6_dst_addr]) AS addr
FROM flow_records"""

CLASSIFY_LOCALITY = f"""
WITH localities AS (
    SELECT addr, if(
        padded IN ('v4 000.000.000.000', 'v4 255.255.255.255')
        OR padded[:6] IN ('v4 010', 'v4 127') OR padded[:6] BETWEEN 'v4 224' AND 'v4 239'
        OR padded[:10] IN ('v4 169.254', 'v4 192.168')
        OR padded[:10] BETWEEN 'v4 172.016' AND 'v4 172.031'
        OR padded SIMILAR TO 'v6 ((0000:){{7}}000[01]|f[cdf].*|fe[89ab].*)',
        'private', 'public') AS locality
    FROM (SELECT addr, {sortable_address("addr")} AS padded FROM ({_ADDRESSES}))
)
SELECT flow_id, src.locality AS src_locality, dst.locality AS dst_locality,
    if('public' IN (src.locality, dst.locality), 'public', coalesce(src.locality, dst.locality))
        AS flow_locality
FROM ({NORMALIZE_FLOWS})
LEFT JOIN localities AS src ON src.addr = src_addr
LEFT JOIN localities AS dst ON dst.addr = dst_addr"""

GEOLOCATE_IPS = address_ranges(_ADDRESSES)

LABEL_AUTONOMOUS_SYSTEMS = f"""
WITH owners AS (
    SELECT *, coalesce(as_org || ' (' || asn || ')', as_org, asn::VARCHAR) AS owner_name
    FROM ({GEOLOCATE_IPS})
)
SELECT flow_id, if(src_locality = 'private', 'PRIVATE', src.owner_name) AS src_as,
    if(dst_locality = 'private', 'PRIVATE', dst.owner_name) AS dst_as,
    own.owner_name AS autonomous_system, own.country, own.city, own.lat, own.lon
FROM ({NORMALIZE_FLOWS}) JOIN ({CLASSIFY_LOCALITY}) USING (flow_id)
LEFT JOIN owners AS src ON src.addr = src_addr
LEFT JOIN owners AS dst ON dst.addr = dst_addr
LEFT JOIN owners AS own ON own.addr = CASE
    WHEN src_locality = 'public' THEN src_addr WHEN dst_locality = 'public' THEN dst_addr END"""

_ENRICHED = f"""
SELECT * FROM ({_FLOWS})
JOIN ({NAME_SERVICES}) USING (flow_id) JOIN ({CLASSIFY_LOCALITY}) USING (flow_id)
JOIN ({LABEL_AUTONOMOUS_SYSTEMS}) USING (flow_id) JOIN ({EXPAND_TCP_FLAGS}) USING (flow_id)"""

ENRICH_FLOWS = f"""
SELECT flow_id, {utc_date("received_at")} AS index_day, host, version, direction, ip_version,
    src_addr, dst_addr, bytes, packets, tags, protocol_name, src_port_name, dst_port_name,
    flow_locality, src_as, dst_as, autonomous_system, country, city, tcp_flags_label
FROM ({_ENRICHED})"""

STREAM_FLOW_TRAFFIC = f"""
SELECT {floor_time("coalesce(last_switched, received_at)", 300)} AS bucket_start, host, {_TRAFFIC}
FROM ({_FLOWS}) GROUP BY ALL"""


def _terms(flows: str, fields: str) -> str:
    structs = ", ".join(
        f"{{'facet': '{name}', 'term': {name}::VARCHAR}}" for name in fields.split()
    )
    return f"""
    SELECT received_at, bytes, packets, unnest([{structs}], recursive := true) FROM ({flows})"""


def _ranked_terms(flows: str, fields: str, measure: str) -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY facet ORDER BY {measure} DESC, term))::INTEGER
        AS term_rank
    FROM (SELECT facet, term, {_TRAFFIC} FROM ({_terms(flows, fields)})
        WHERE term IS NOT NULL GROUP BY ALL)"""


def _rates(flows: str, fields: str) -> str:
    return f"""
    WITH hourly AS (
        SELECT facet, term, floor(epoch(received_at) / 3600)::BIGINT AS hour_no, {_TRAFFIC}
        FROM ({_terms(flows, fields)}) GROUP BY ALL
    ), amounts AS (
        SELECT * FROM hourly UNPIVOT (amount FOR metric IN (bytes, packets, flows))
        WHERE term IS NOT NULL
    ), leaders AS (
        SELECT facet, metric, term FROM amounts GROUP BY facet, metric, term
        QUALIFY row_number() OVER (PARTITION BY facet, metric ORDER BY sum(amount) DESC, term) <= 10
    ), grid AS (
        SELECT *, unnest((SELECT range(min(hour_no) + 2, max(hour_no)) FROM hourly)) AS hour_no
        FROM leaders
    )
    SELECT facet, metric, term, to_timestamp(hour_no * 3600) AS bucket_start,
        greatest(amount, 0) / 3600 AS per_second
    FROM grid LEFT JOIN amounts USING (facet, metric, term, hour_no)"""


def _breakdown(
    panel: str,
    parent_col: str,
    parents: int,
    child_col: str,
    children: int,
    measure: str,
) -> str:
    return f"""
    SELECT '{panel}' AS panel, parent_term, child_term,
        (dense_rank() OVER (ORDER BY parent_total DESC, parent_term))::INTEGER AS parent_rank,
        (row_number() OVER (PARTITION BY parent_term, child_term IS NULL
            ORDER BY child_total DESC, child_term))::INTEGER AS child_rank,
        parent_total, child_total
    FROM (
        SELECT {parent_col} AS parent_term, {child_col} AS child_term,
            sum(coalesce({measure}, 0))::BIGINT AS child_total,
            (sum(child_total) OVER (PARTITION BY {parent_col}))::BIGINT AS parent_total
        FROM enriched WHERE {parent_col} IS NOT NULL GROUP BY {parent_col}, {child_col})
    QUALIFY parent_rank <= {parents} AND child_rank <= {children} AND child_term IS NOT NULL"""


_ENDPOINTS = "src_addr dst_addr src_port_name dst_port_name autonomous_system"
_COUNTED = f"{_ENDPOINTS} country city tcp_flags_label tos vlan"
_OVERVIEW = f"{_COUNTED} version direction flow_locality host"

TOP_TERMS = f"""
SELECT facet, term, term_rank, bytes FROM ({_ranked_terms(_ENRICHED, _OVERVIEW, "bytes")})
WHERE term_rank <= CASE WHEN facet IN ('version', 'direction', 'flow_locality') THEN 5
    WHEN facet = 'tcp_flags_label' THEN 255 ELSE 50 END"""

TRAFFIC_TABLE = f"""
WITH kept AS (
    {_ranked_terms(_ENRICHED, f"{_ENDPOINTS} protocol_name host", "bytes")}
    QUALIFY term_rank <= 500
)
SELECT facet, term_rank, term, bytes, packets, flows FROM kept
UNION ALL SELECT facet, 0, NULL, sum(bytes)::BIGINT, sum(packets)::BIGINT, sum(flows)::BIGINT
FROM kept GROUP BY facet"""

CARDINALITY = f"""
SELECT facet, count(DISTINCT term) AS n_distinct, count(term) AS n_present
FROM unnest({_COUNTED.split()}) AS facets(facet)
LEFT JOIN ({_terms(_ENRICHED, _COUNTED)}) USING (facet) GROUP BY facet"""

NESTED_TOP_TERMS = f"""
WITH enriched AS ({_ENRICHED})
{_breakdown("places", "country", 10, "city", 10, "bytes")}
UNION ALL {_breakdown("source_ports", "src_addr", 10, "src_port_name", 10, "bytes")}
UNION ALL {_breakdown("destination_ports", "dst_addr", 10, "dst_port_name", 10, "bytes")}
UNION ALL {_breakdown("protocols", "ip_version", 5, "protocol_name", 50, "bytes")}
UNION ALL {_breakdown("owners", "dst_as", 50, "src_as", 50, "1")}"""

RATE_SERIES_BY_FIELD = _rates(
    _ENRICHED,
    f"{_OVERVIEW} input_snmp output_snmp protocol_name ip_version src_as dst_as",
)

RATE_SERIES = f"""
SELECT metric, term AS src_addr, bucket_start, per_second FROM ({_rates(_FLOWS, "src_addr")})"""

EXPORTER_INTERFACES = f"""
SELECT facet, term, term_rank, flows
FROM ({_ranked_terms(_FLOWS, "host input_snmp output_snmp", "flows")}) WHERE term_rank <= 50"""

CONVERSATION_PARTNERS = f"""
WITH pairs AS (
    SELECT src_addr, dst_addr, {_TRAFFIC} FROM ({NORMALIZE_FLOWS})
    WHERE src_addr IS NOT NULL GROUP BY ALL
), sources AS (
    SELECT src_addr, (row_number() OVER (ORDER BY sum(bytes) DESC, src_addr))::INTEGER AS src_rank
    FROM pairs GROUP BY src_addr QUALIFY src_rank <= 50
)
SELECT src_addr, dst_addr, src_rank,
    (row_number() OVER (PARTITION BY src_addr ORDER BY bytes DESC, dst_addr))::INTEGER AS dst_rank,
    bytes, packets, flows
FROM pairs JOIN sources USING (src_addr) WHERE dst_addr IS NOT NULL QUALIFY dst_rank <= 50"""

_LINKED = f"""
SELECT * FROM ({NORMALIZE_FLOWS}) WHERE src_addr IS NOT NULL AND dst_addr IS NOT NULL"""

TOP_SOURCES_BY_PEERS = f"""
SELECT src_addr,
    (row_number() OVER (ORDER BY count(DISTINCT dst_addr) DESC, src_addr))::INTEGER AS src_rank,
    count(DISTINCT dst_addr) AS peers, count(DISTINCT dst_port) AS ports, count(*) AS flows
FROM ({_LINKED}) GROUP BY src_addr QUALIFY src_rank <= 50"""

FLOW_HISTOGRAM = f"""
SELECT {floor_time("last_switched", 1)} AS bucket_start, version, count(*) AS flows
FROM ({_FLOWS}) WHERE last_switched IS NOT NULL GROUP BY ALL"""

FLOW_GEOHASH_GRID = f"""
WITH located AS ({LABEL_AUTONOMOUS_SYSTEMS})
SELECT geohash, count(*) AS flows
FROM located JOIN ({geohashes("SELECT * FROM located", 2)}) USING (lat, lon) GROUP BY ALL"""

# Inputs and exact results for queries checked against a Python reference or within a tolerance.
CONVERSATION_EDGES = f"SELECT DISTINCT src_addr, dst_addr FROM ({_LINKED})"

SOURCE_BEHAVIOUR = f"""
SELECT src_addr, count(*) AS flows, sum(greatest(bytes, 0))::BIGINT AS bytes,
    sum(greatest(packets, 0))::BIGINT AS packets, count(DISTINCT dst_addr) AS peers
FROM ({NORMALIZE_FLOWS}) WHERE src_addr IS NOT NULL GROUP BY ALL"""

EXACT_CARDINALITY_BY_HOST = f"""
SELECT host, count(*) AS flows, count(DISTINCT src_addr) AS sources,
    count(DISTINCT dst_addr) AS destinations,
    count(DISTINCT [src_addr, dst_addr]) FILTER (src_addr || dst_addr IS NOT NULL) AS pairs
FROM ({_FLOWS}) GROUP BY ROLLUP (host)"""
