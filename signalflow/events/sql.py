"""Independent DuckDB SQL reference implementations used to cross-check the event queries."""

from signalflow.functions.sql import integer, iso_time, log_time, utc_date

_SERVER_ERROR = r"""regexp_matches(message, '" 5\d\d ')"""


def _has_tag(tag: str) -> str:
    return f"(list_contains(tags, '{tag}') IS TRUE)"


def _merged(field_path: str) -> str:
    host_col = f"host_meta.{field_path}"
    input_col = f"input_meta.{field_path}"
    return f"""CASE WHEN {host_col} <> {input_col} THEN [{host_col}, {input_col}]
        WHEN coalesce({host_col}, {input_col}) IS NOT NULL THEN [coalesce({host_col}, {input_col})] END"""


PARSE_EVENT_TIME = f"""
SELECT *, coalesce({iso_time("sent_at")}, {log_time("sent_at")}) AS ts
FROM (SELECT event_id, shipper.sent_at FROM log_events)"""

FILTER_EVENTS = f"""
SELECT event_id, 'foreign' AS rule_name FROM log_events
WHERE log_type IS DISTINCT FROM 'access' AND host_meta.env = 'prod'
UNION ALL SELECT event_id, 'middle_hosts' FROM log_events
WHERE shipper.hostname >= 'web-10' AND shipper.hostname < 'web-20'
UNION ALL SELECT event_id, 'server_error' FROM log_events WHERE {_SERVER_ERROR}
UNION ALL SELECT event_id, 'no_request' FROM log_events
WHERE contains(message, 'HTTP/') IS NOT TRUE AND NOT {_has_tag("audit")}
UNION ALL SELECT event_id, 'trial' FROM log_events
WHERE {_has_tag("canary")} OR input_meta.env IN ('stage', '')
UNION ALL SELECT event_id, 'either' FROM log_events
WHERE (error_info IS NOT NULL) <> {_has_tag("debug")}
UNION ALL SELECT event_id, 'not_both' FROM log_events
WHERE shipper.hostname IS NULL OR shipper.file_path IS NULL"""

ROUTE_EVENTS = f"""
SELECT event_id, CASE
    WHEN {_has_tag("debug")} THEN 'debug'
    WHEN log_type = 'error' OR error_info IS NOT NULL THEN 'errors'
    WHEN {_SERVER_ERROR} THEN 'alerts'
    WHEN log_type = 'access' THEN 'access'
    ELSE 'other' END AS route, message
FROM log_events"""

MUTATE_FIELDS = f"""
SELECT event_id, CASE WHEN shipper IS NOT NULL THEN struct_pack(
        host := shipper.hostname, file_path := shipper.file_path,
        byte_offset := {integer("shipper.byte_offset")}, sent_at := shipper.sent_at
    ) END AS shipper,
    struct_pack(env := 'archive', roles := host_meta.roles, site := host_meta.site) AS host_meta
FROM log_events"""

DECORATE_FIELDS = """
SELECT event_id, coalesce(log_type, 'access') AS log_type,
    if(host_meta.env IS NULL, ['indexed'], [host_meta.env, 'indexed']) AS env,
    coalesce(host_meta.roles, []) || ['web'] AS roles,
    struct_pack("zone" := host_meta.site.zone) AS site
FROM log_events"""

TAG_EVENTS = """
SELECT event_id, if(log_type = 'error', list_filter(coalesce(tags, []) || ['problem', 'audit'],
    lambda tag: tag IS NULL OR tag NOT IN ('debug', 'tmp')), tags) AS tags
FROM log_events"""

FORMAT_FIELDS = f"""
SELECT event_id,
    coalesce(shipper.hostname, '%{{[shipper][hostname]}}') || ':'
        || coalesce(shipper.file_path, '%{{[shipper][file_path]}}') AS origin,
    concat(coalesce(log_type, '%{{log_type}}'), ' #', event_id, ' (',
        if(tags IS NULL, '%{{tags}}', array_to_string(tags, ',')), ')') AS headline,
    strftime({utc_date("received_at")}, 'logs-%Y.%m.%d') AS index_name
FROM log_events"""

MERGE_FIELDS = f"""
SELECT event_id, {_merged("env")} AS env,
    coalesce(list_filter(joined, lambda role, place: list_position(joined, role) = place),
        host_meta.roles, input_meta.roles) AS roles,
    coalesce(joined, host_meta.roles, input_meta.roles) AS roles_with_repeats,
    {_merged("site.zone")} AS "zone", {_merged("site.rack")} AS rack
FROM (SELECT *, host_meta.roles || input_meta.roles AS joined FROM log_events)"""

MAP_EVENTS = r"""
SELECT event_id, log_type, CASE WHEN log_type = 'error'
    THEN regexp_replace(string_split(message, chr(10))[1], '\d+', '0', 'g') END AS shape
FROM log_events"""

FLAT_MAP_EVENTS = f"""
WITH kept AS (SELECT * FROM log_events WHERE NOT {_has_tag("debug")})
SELECT event_id, 0 AS copy_no, NULL::VARCHAR AS role_name, message FROM kept
UNION ALL
SELECT event_id, generate_subscripts(host_meta.roles, 1)::INTEGER, unnest(host_meta.roles), message
FROM kept"""
