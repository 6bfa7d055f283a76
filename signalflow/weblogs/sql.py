"""Independent DuckDB SQL reference implementations for cross-checking the web log queries."""

from signalflow.functions.sql import (
    address_ranges,
    floor_time,
    geohashes,
    log_time,
    utc_date,
)

_TEXT = r"([^\r\n]*?)"
_START = rf"^([^\s\v]+) - {_TEXT} \[(\d\d/[A-Z][a-z][a-z]/\d{{4}}(?::\d\d){{3}} [+-]\d{{4}})\]"
_REQUEST = rf'{_START} "(\w+) {_TEXT} HTTP/([\d.]+)" (\d{{3}}) (\d+|-)( "{_TEXT}")?( "{_TEXT}")?'
_NO_REQUEST = rf'{_START} "-" ()()()(\d{{3}}) (-)()()()()'
_PARTS = """['addr', 'who', 'stamp', 'verb', 'url', 'http', 'code', 'size',
    'has_referrer', 'referrer', 'has_agent', 'agent']"""

PARSE_ACCESS_LOGS = f"""
SELECT event_id, part.addr AS remote_ip, part.who AS user_name, {log_time("part.stamp")} AS ts,
    nullif(part.verb, '') AS method, if(part.verb = '', NULL, part.url) AS url,
    nullif(part.http, '') AS http_version, TRY_CAST(part.code AS INTEGER) AS response_code,
    TRY_CAST(nullif(part.size, '-') AS BIGINT) AS bytes,
    if(part.has_referrer = '', NULL, part.referrer) AS referrer,
    if(part.has_agent = '', NULL, part.agent) AS agent
FROM (
    SELECT event_id, if(regexp_matches(message, '{_REQUEST}'),
        regexp_extract(message, '{_REQUEST}', {_PARTS}),
        regexp_extract(message, '{_NO_REQUEST}', {_PARTS})) AS part
    FROM log_events)
WHERE ts IS NOT NULL AND (part.size = '-' OR bytes IS NOT NULL)"""

CLASSIFY_USER_AGENTS = rf"""
WITH agents AS (
    SELECT agent, count(*) AS requests FROM ({PARSE_ACCESS_LOGS})
    WHERE agent IS NOT NULL GROUP BY ALL
), winners AS (
    SELECT agent, facet, family_name,
        nullif(regexp_extract(agent[strpos(agent, marker) + length(marker):], '^\d+'), '') AS major
    FROM agents JOIN agent_rules ON contains(agent, marker)
    QUALIFY rule_id = min(rule_id) OVER (PARTITION BY agent, facet)
)
SELECT agents.*, coalesce(browser.family_name, 'Other') AS browser, browser.major AS browser_major,
    coalesce(os.family_name, 'Other') AS os_name, os.major AS os_major
FROM agents
LEFT JOIN winners AS browser ON browser.agent = agents.agent AND browser.facet = 'browser'
LEFT JOIN winners AS os ON os.agent = agents.agent AND os.facet = 'os'"""

ENRICH_ACCESS_LOGS = f"""
WITH parsed AS ({PARSE_ACCESS_LOGS})
SELECT event_id, ts, {utc_date("ts")} AS index_day, remote_ip, user_name, method, url,
    http_version, response_code, bytes, referrer, browser, browser_major, os_name, os_major,
    country, city, lat, lon
FROM parsed LEFT JOIN ({CLASSIFY_USER_AGENTS}) USING (agent)
LEFT JOIN ({address_ranges("SELECT remote_ip AS addr FROM parsed")}) ON addr = remote_ip"""

RESPONSE_CODES_OVER_TIME = f"""
SELECT {floor_time("ts", 3600)} AS bucket_start, response_code,
    (row_number() OVER (PARTITION BY bucket_start ORDER BY count(*) DESC, response_code))::INTEGER
        AS code_rank,
    count(*) AS requests
FROM ({PARSE_ACCESS_LOGS}) GROUP BY bucket_start, response_code QUALIFY code_rank <= 5"""

ERROR_LEVELS_OVER_TIME = f"""
SELECT {floor_time("logged_at", 12 * 3600)} AS bucket_start, severity,
    (row_number() OVER (PARTITION BY bucket_start ORDER BY count(*) DESC, severity))::INTEGER
        AS severity_rank,
    count(*) AS errors
FROM (SELECT error_info.* FROM log_events) WHERE logged_at IS NOT NULL AND severity IS NOT NULL
GROUP BY bucket_start, severity QUALIFY severity_rank <= 5"""

RECENT_ERRORS = """
SELECT (row_number() OVER (ORDER BY logged_at DESC, event_id DESC))::INTEGER AS row_no, *
FROM (SELECT event_id, error_info.*, message FROM log_events)
WHERE logged_at IS NOT NULL QUALIFY row_no <= 500"""

RECENT_REQUESTS = f"""
SELECT (row_number() OVER (ORDER BY ts DESC, event_id DESC))::INTEGER AS row_no,
    event_id, ts, remote_ip, method, url, response_code
FROM ({PARSE_ACCESS_LOGS}) QUALIFY row_no <= 500"""

TOP_URL_STATUSES = f"""
SELECT url, response_code,
    (dense_rank() OVER (ORDER BY url_requests DESC, url))::INTEGER AS url_rank,
    (row_number() OVER (PARTITION BY url ORDER BY requests DESC, response_code))::INTEGER
        AS code_rank,
    url_requests, requests
FROM (
    SELECT url, response_code, count(*) AS requests,
        (sum(count(*)) OVER (PARTITION BY url))::BIGINT AS url_requests
    FROM ({PARSE_ACCESS_LOGS}) WHERE url IS NOT NULL GROUP BY url, response_code)
QUALIFY url_rank <= 5 AND code_rank <= 5"""

VISITOR_BREAKDOWN = f"""
WITH classified AS (
    SELECT * FROM ({PARSE_ACCESS_LOGS}) JOIN ({CLASSIFY_USER_AGENTS}) USING (agent)
), visits(facet, family_name, major, remote_ip) AS (
    SELECT 'browser', browser, browser_major, remote_ip FROM classified
    UNION ALL SELECT 'os', os_name, os_major, remote_ip FROM classified
), families AS (
    SELECT facet, family_name, count(DISTINCT remote_ip) AS family_visitors,
        row_number() OVER (PARTITION BY facet ORDER BY family_visitors DESC, family_name) AS place
    FROM visits GROUP BY facet, family_name QUALIFY place <= 5
), majors AS (
    SELECT facet, family_name, major, count(DISTINCT remote_ip) AS major_visitors,
        row_number() OVER (PARTITION BY facet, family_name ORDER BY major_visitors DESC, major)
            AS place
    FROM visits WHERE major IS NOT NULL GROUP BY facet, family_name, major QUALIFY place <= 5
)
SELECT facet, family_name, major, families.place::INTEGER AS family_rank,
    majors.place::INTEGER AS major_rank, family_visitors, major_visitors
FROM families LEFT JOIN majors USING (facet, family_name)"""

# Exact counts used as the baseline for the two approximate queries.
EXACT_VISITOR_MAP = f"""
WITH located AS ({ENRICH_ACCESS_LOGS})
SELECT geohash, count(*) AS requests, count(DISTINCT remote_ip) AS visitors
FROM located JOIN ({geohashes("SELECT * FROM located", 3)}) USING (lat, lon) GROUP BY ALL"""

EXACT_VISITORS_BY_DAY = f"""
WITH visits AS (SELECT {utc_date("ts")} AS visit_day, remote_ip FROM ({PARSE_ACCESS_LOGS}))
SELECT visit_day, count(*) AS requests, count(DISTINCT remote_ip) AS day_visitors, (
    SELECT count(DISTINCT remote_ip) FROM visits
    WHERE visit_day BETWEEN today.visit_day - 6 AND today.visit_day) AS week_visitors
FROM visits AS today GROUP BY visit_day"""


def _dashboard_sql(view_name: str, start: str, end: str, seconds: int) -> str:
    def build_time_filter(column: str) -> str:
        return f"{column} >= TIMESTAMPTZ '{start}:00+00' AND {column} < TIMESTAMPTZ '{end}:00+00'"

    def apply_view(panel_sql: str) -> str:
        requests_sql = (
            f"SELECT * FROM ({PARSE_ACCESS_LOGS}) WHERE {build_time_filter('ts')}"
        )
        return (
            panel_sql.replace(PARSE_ACCESS_LOGS, requests_sql)
            .replace("logged_at IS NOT NULL", build_time_filter("logged_at"))
            .replace(floor_time("ts", 3600), floor_time("ts", seconds))
            .replace(
                floor_time("logged_at", 12 * 3600), floor_time("logged_at", seconds)
            )
        )

    return f"""
    SELECT '{view_name}' AS view_name, * FROM (
        SELECT 'codes' AS panel, bucket_start AS panel_time, response_code::VARCHAR AS term,
            NULL::VARCHAR AS detail, requests AS amount FROM ({apply_view(RESPONSE_CODES_OVER_TIME)})
        UNION ALL SELECT 'levels', bucket_start, severity, NULL, errors
            FROM ({apply_view(ERROR_LEVELS_OVER_TIME)})
        UNION ALL SELECT 'urls', NULL, url, response_code::VARCHAR, requests
            FROM ({apply_view(TOP_URL_STATUSES)})
        UNION ALL SELECT facet, NULL, family_name, major, major_visitors
            FROM ({apply_view(VISITOR_BREAKDOWN)})
        UNION ALL SELECT 'map', NULL, geohash, NULL, visitors FROM ({apply_view(EXACT_VISITOR_MAP)})
        UNION ALL SELECT 'errors', logged_at, client, message, row_no
            FROM ({apply_view(RECENT_ERRORS)}))"""


REFRESH_LOG_DASHBOARD = f"""
{_dashboard_sql("long", "2024-02-24 06:40", "2024-03-08 14:10", 3 * 3600)}
UNION ALL {_dashboard_sql("short", "2024-03-03 13:55", "2024-03-03 14:10", 30)}"""
