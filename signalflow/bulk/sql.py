"""Independent DuckDB SQL implementations of the bulk queries, used to cross-check results."""

from signalflow.functions.sql import iso_time

_JSON_STRING = r'\s*"(?:[^"\\]|\\.)*"\s*'


def validated_accounts(
    dialect: str, delimiter: str, null_marker: str, true_word: str, separators: str
) -> str:
    """Build the SQL that validates each account line in a dialect.

    `separators` is the decimal separator followed by the thousands separator.
    """
    return rf"""
    WITH split AS (
        SELECT line_id, list_transform(
            regexp_extract_all(line_text || '{delimiter}',
                '("(?:[^"\\]|\\.)*"|[^{delimiter}]*){delimiter}', 1),
            lambda field: nullif(
                if(field[1] = '"', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field),
                '{null_marker}')) AS fields,
            translate(fields[2], '{separators}', '.') AS digits,
            translate(fields[3], '{separators}', '.') AS amount
        FROM import_lines WHERE dialect = '{dialect}'
    ), typed AS (
        SELECT line_id, fields[1] AS handle,
            if(digits SIMILAR TO '[+-]?\d+', TRY_CAST(digits AS BIGINT), NULL) AS visits,
            if(amount SIMILAR TO '[+-]?(\d{{1,16}}\.?|\d{{0,16}}\.\d\d?)',
                TRY_CAST(amount AS DECIMAL(18, 2)), NULL) AS balance,
            lower(fields[4]) = '{true_word}' AS verified, {iso_time("fields[5]")} AS joined_at,
            if(fields[6] SIMILAR TO '\s*\[(\s*|{_JSON_STRING}(,{_JSON_STRING})*)\]\s*',
                TRY_CAST(fields[6] AS JSON) ->> '$[*]', NULL) AS topics,
            fields
        FROM split
    ), judged AS (
        SELECT * EXCLUDE (fields), CASE
            WHEN len(fields) <> 7 THEN 'wrong_width'
            WHEN handle IS NULL THEN 'null_key'
            WHEN (fields[2] IS NULL) <> (visits IS NULL) OR (fields[3] IS NULL) <> (balance IS NULL)
                OR (fields[5] IS NULL) <> (joined_at IS NULL)
                OR (fields[6] IS NULL) <> (topics IS NULL) THEN 'bad_value' END AS reason
        FROM typed
    )
    SELECT line_id, reason FROM judged WHERE reason IS NOT NULL
    UNION ALL BY NAME SELECT * FROM judged WHERE reason IS NULL"""


VALIDATE_IMPORT = validated_accounts("regional", ";", "NULL", "yes", ",.")

EXPORT_CSV = """
SELECT profile_id, concat(handle) AS handle, concat(display_name) AS display_name,
    concat(followers) AS followers, concat(balance) AS balance,
    CASE verified WHEN true THEN 'True' WHEN false THEN 'False' ELSE '' END AS verified,
    concat(strftime(timezone('UTC', joined_at), '%Y-%m-%d %H:%M:%S+0000')) AS joined_at,
    concat('0x' || lower(hex(avatar))) AS avatar
FROM user_profiles"""

RESTORE_TABLE = """
SELECT profile_id, nullif(handle, '') AS handle, nullif(display_name, '') AS display_name,
    nullif(status, '') AS status, nullif(tier, '') AS tier, followers, balance, verified,
    date_trunc('second', joined_at) AS joined_at, avatar, address, links, topics, settings
FROM user_profiles"""
