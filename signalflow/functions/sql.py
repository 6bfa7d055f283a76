"""DuckDB equivalents of the column functions, used in each package's cross-check queries."""


def integer(text: str, sql_type: str = "BIGINT") -> str:
    """Build SQL to parse an optionally signed integer, allowing surrounding whitespace."""
    return rf"TRY_CAST(regexp_extract({text}, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS {sql_type})"


def words(text: str) -> str:
    """Build SQL to tokenize text into lowercase words."""
    return (
        rf"list_transform(regexp_extract_all({text}, '[\pL\pN_]+'), lambda w: lower(w))"
    )


def hashtags(text: str) -> str:
    """Build SQL to extract hashtags."""
    return rf"""list_filter(
        regexp_extract_all({text}, '(?:^|[^\pL\pN_&/])[#＃]([\pL\pN_]+)', 1),
        lambda tag: regexp_matches(tag, '\pL'))"""


def mentions(text: str) -> str:
    """Build SQL to extract mentioned usernames."""
    return rf"""list_transform(
        regexp_extract_all({text}, '(?:^|[^\pL\pN_])[@＠](\w+)', 1), lambda name: name[:20])"""


def has_content(text: str) -> str:
    """Build SQL to check whether text contains a character above U+0020."""
    return rf"regexp_matches({text}, '[^\x00-\x20]')"


def utc_date(timestamp: str) -> str:
    """Build SQL to extract the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def floor_time(timestamp: str, seconds: int) -> str:
    """Build SQL to round a timestamp down to a multiple of `seconds`."""
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def log_time(text: str) -> str:
    """Build SQL to parse an access log timestamp."""
    return rf"""CASE
        WHEN {text} SIMILAR TO '\d\d/[A-Z][a-z]{{2}}/\d{{4}}(:[0-5]\d){{3}} [+-]\d{{4}}'
        THEN try_strptime({text}, '%d/%b/%Y:%H:%M:%S %z') END"""


def iso_time(text: str) -> str:
    """Build SQL to parse a timestamp in one of the supported ISO-like formats."""
    pattern = r"'^(\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d)(?::([0-5]\d))?)?([+-]\d{4})?$'"
    parts = [
        f"coalesce(nullif(regexp_extract({text}, {pattern}, {group}), ''), '{default}')"
        for group, default in enumerate(["no date", "00:00", "00", "+0000"], start=1)
    ]
    return f"try_strptime(concat_ws(' ', {', '.join(parts)}), '%Y-%m-%d %H:%M %S %z')"


def sortable_address(text: str) -> str:
    """Build SQL to zero-pad an IP address so that lexicographic order matches numeric order."""
    prefix, suffix = (
        f"regexp_extract_all(split_part({text}, '::', {n}), '[^:]+')" for n in (1, 2)
    )
    num_groups = f"len({prefix}) + len({suffix})"
    group = "[0-9a-fA-F]{1,4}"
    groups = f"({group}(:{group})*)?"
    return rf"""CASE
        WHEN {text} SIMILAR TO '\d{{1,3}}(\.\d{{1,3}}){{3}}'
            AND list_max(TRY_CAST(string_split({text}, '.') AS INTEGER[])) <= 255
        THEN 'v4 ' || array_to_string(
            list_transform(string_split({text}, '.'), lambda n: lpad(n, 3, '0')), '.')
        WHEN {text} SIMILAR TO '{group}(:{group}){{7}}'
            OR ({text} SIMILAR TO '{groups}::{groups}' AND {num_groups} < 8)
        THEN 'v6 ' || array_to_string(list_transform(
            {prefix} || list_transform(range(8 - ({num_groups})), lambda n: '0') || {suffix},
            lambda g: lpad(lower(g), 4, '0')), ':')
    END"""


def address_ranges(address_query: str) -> str:
    """Build SQL to left join each distinct `addr` in a query to its IP range."""
    return f"""
    WITH wanted AS (
        SELECT addr, {sortable_address("addr")} AS position
        FROM (SELECT DISTINCT addr FROM ({address_query}) WHERE addr IS NOT NULL)
    ), spans AS (
        SELECT range_id, {sortable_address("first_addr")} AS low,
            {sortable_address("last_addr")} AS high
        FROM ip_ranges
    ), best AS (
        SELECT addr, min(range_id) AS range_id
        FROM wanted JOIN spans ON position BETWEEN low AND high
        WHERE low[:2] = high[:2] GROUP BY addr
    )
    SELECT addr, range_id, country, city, lat, lon, asn, as_org
    FROM wanted LEFT JOIN best USING (addr) LEFT JOIN ip_ranges USING (range_id)"""


def geohashes(point_query: str, precision: int) -> str:
    """Build SQL to compute the `geohash` of each distinct, valid (`lat`, `lon`) in a query."""
    return f"""
    WITH RECURSIVE halving(lat, lon, bits, code, south, north, west, east) AS (
        SELECT DISTINCT lat, lon, 0, 0, -90e0, 90e0, -180e0, 180e0 FROM ({point_query})
        WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
        UNION ALL
        SELECT lat, lon, bits + 1, code * 2 + upper_half::INTEGER,
            if(by_lat AND upper_half, middle, south), if(by_lat AND NOT upper_half, middle, north),
            if(by_lat OR NOT upper_half, west, middle), if(by_lat OR upper_half, east, middle)
        FROM (
            SELECT *, bits % 2 = 1 AS by_lat, if(by_lat, south + north, west + east) / 2 AS middle,
                if(by_lat, lat, lon) >= middle AS upper_half
            FROM halving WHERE bits < {5 * precision})
    )
    SELECT lat, lon, array_to_string(list_transform(range({precision} - 1, -1, -1),
        lambda place: '0123456789bcdefghjkmnpqrstuvwxyz'[(code >> (5 * place)) % 32 + 1]), ''
    ) AS geohash
    FROM halving WHERE bits = {5 * precision}"""
