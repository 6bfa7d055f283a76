"""Independent DuckDB SQL implementations of the post queries, used to cross-check results."""

from signalflow.functions.sql import (
    floor_time,
    has_content,
    hashtags,
    integer,
    mentions,
    utc_date,
    words,
)

_POLL_TIME = "TIMESTAMPTZ '2024-03-09 00:00:00+00'"

# Matches a hex-encoded UTF-8 sequence, possibly truncated: a lead byte and any continuation bytes.
_SEQUENCE = "[CD].[89AB].|E.(?:[89AB].){1,2}|F.(?:[89AB].){1,3}|.."

RECORD_TEXTS = f"""
SELECT record_id, layout, file_name, array_to_string(if(layout = 'raw',
    list_transform(regexp_extract_all(hex(record), '..'), lambda byte: chr(('0x' || byte)::INT)),
    list_transform(regexp_extract_all(hex(record), '{_SEQUENCE}'),
        lambda bytes: coalesce(TRY(decode(unhex(bytes))), chr(65533)))), '') AS line
FROM post_files"""

RECORD_FIELDS = f"""
SELECT record_id, layout, file_name, list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
FROM ({RECORD_TEXTS})"""

_RAW_RECORDS = rf"""
SELECT record_id,
    list_transform(fields, lambda field: regexp_replace(field, '\r\n?', chr(10), 'g')) AS fields
FROM ({RECORD_FIELDS}) WHERE layout = 'raw'
QUALIFY record_id > min(record_id) OVER (PARTITION BY file_name)"""

RAW_POSTS = f"""
SELECT record_id, fields[1] AS unit_id, fields[6] AS gender, fields[20] AS text,
    fields[22] AS tweet_count, fields[25] AS tweet_location, fields[26] AS user_timezone
FROM ({_RAW_RECORDS}) WHERE len(fields) >= 26"""


def _place_matches_sql(posts: str) -> str:
    return f"""
    SELECT tweet_location, place_name, kind, country, start, size
    FROM (SELECT DISTINCT tweet_location, {words("tweet_location")} AS parts FROM {posts}),
        unnest(range(1, len(parts) + 1)) AS starts(start), range(1, 5) AS sizes(size), gazetteer
    WHERE start + size - 1 <= len(parts) AND parts[start:start + size - 1] = {words("place_name")}
    """


EXTRACT_HASHTAGS = (
    f"SELECT record_id, {hashtags('text')} AS hashtags FROM ({RAW_POSTS})"
)

NORMALIZE_LOCATION = f"""
WITH posts AS ({RAW_POSTS}), best AS (
    SELECT tweet_location,
        first(country ORDER BY kind <> 'country', start, size DESC, country) AS country
    FROM ({_place_matches_sql("posts")}) GROUP BY ALL
)
SELECT record_id, tweet_location, coalesce(country, '') AS normalized_location
FROM posts LEFT JOIN best USING (tweet_location)"""

ENRICHED_POSTS = f"""
SELECT record_id, unit_id, gender, text, {hashtags("text")} AS hashtags, tweet_count,
    tweet_location, normalized_location, user_timezone
FROM ({RAW_POSTS}) JOIN ({NORMALIZE_LOCATION}) USING (record_id, tweet_location)"""

EXTRACT_PLACES = f"""
WITH matches AS ({_place_matches_sql("stored_posts")}), entries AS (
    SELECT *, 'countries' AS list_name, country AS entry FROM matches
    UNION ALL SELECT *, kind, place_name FROM matches
), firsts AS (
    SELECT tweet_location, list_name, entry, min((kind <> 'country', start, -size)) AS place
    FROM entries GROUP BY ALL
), lists AS (
    SELECT tweet_location, list_name, string_agg(entry, ',' ORDER BY place, entry) AS joined
    FROM firsts GROUP BY ALL
)
SELECT tweet_location,
    coalesce(max(joined) FILTER (list_name = 'countries'), '') AS countries,
    coalesce(max(joined) FILTER (list_name = 'region'), '') AS regions,
    coalesce(max(joined) FILTER (list_name = 'city'), '') AS cities
FROM stored_posts LEFT JOIN lists USING (tweet_location)
WHERE tweet_location <> '' GROUP BY ALL"""

DESCRIBE_STORED_POSTS = rf"""
SELECT unit_id, array_to_string({hashtags("tweet_text")}, ',') AS hashtags,
    array_to_string({mentions("tweet_text")}, ',') AS mentions,
    array_to_string(list_transform(regexp_extract_all(tweet_text, 'https?://[^\s\v]*'),
        lambda url: rtrim(url, '.,!?)')), ',') AS urls,
    countries, regions, cities
FROM stored_posts LEFT JOIN ({EXTRACT_PLACES}) USING (tweet_location)
WHERE tweet_text IS NOT NULL"""

_PARSED_MESSAGES = r"""
SELECT msg_offset, ts, document ->> '_unit_id' AS unit_id, document ->> 'gender' AS gender,
    document ->> 'text' AS text,
    if(json_type(document, '$.hashtags') = 'ARRAY', document ->> '$.hashtags[*]', NULL) AS hashtags,
    document ->> 'tweet_count' AS tweet_count, document ->> 'tweet_location' AS tweet_location,
    document ->> 'normalized_location' AS normalized_location,
    document ->> 'user_timezone' AS user_timezone, payload, document,
    coalesce((document -> '_unit_id')::VARCHAR SIMILAR TO '".+"|-?\d+', false) AS has_id
FROM (
    SELECT *, if(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', payload::JSON, NULL) AS document
    FROM post_messages)"""

DECODE_MESSAGES = f"""
SELECT * EXCLUDE (payload, document, has_id) FROM ({_PARSED_MESSAGES}) WHERE has_id"""

_CURRENT_POSTS = f"""
SELECT * FROM ({DECODE_MESSAGES})
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY unit_id)"""

LATEST_BY_KEY = f"""
SELECT unit_id, msg_offset, ts, payload, count(*) OVER same_id AS versions
FROM ({_PARSED_MESSAGES}) WHERE has_id WINDOW same_id AS (PARTITION BY unit_id)
QUALIFY msg_offset = max(msg_offset) OVER same_id"""

INFER_DOCUMENT_FIELDS = f"""
WITH RECURSIVE nodes(msg_offset, names, node) AS (
    SELECT msg_offset, []::VARCHAR[], document FROM ({_PARSED_MESSAGES})
    UNION ALL
    SELECT msg_offset, if(json_type(node) = 'OBJECT', names || [child.key], names), child.value
    FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), typed AS (
    SELECT msg_offset, array_to_string(names, '.') AS field_path, CASE json_type(node)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
        WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long' END AS field_type
    FROM nodes
)
SELECT field_path, field_type, count(DISTINCT msg_offset) AS documents,
    count(*) OVER (PARTITION BY field_path) > 1 AS has_conflict
FROM typed WHERE field_type IS NOT NULL GROUP BY field_path, field_type"""

DISCOVER_POSTS = f"""
SELECT (row_number() OVER (ORDER BY ts DESC, msg_offset DESC))::INTEGER AS row_no,
    msg_offset, ts, unit_id, text, normalized_location
FROM ({DECODE_MESSAGES})
WHERE ts >= '2024-03-01 00:00:00+00' AND ts < '2024-03-08 00:00:00+00' QUALIFY row_no <= 500"""

SEARCH_DOCUMENTS = f"""
WITH tested AS (
    SELECT msg_offset, unit_id, true AS "all",
        unit_id IN (SELECT unit_id FROM stored_posts) AS ids,
        list_has_any({words("text")}, ['coffee', 'storm']) AS words,
        ts BETWEEN '2024-03-01 00:00:00+00' AND '2024-03-03 00:00:00+00' AS "range",
        user_timezone IS NOT NULL AS "exists", words AND "range" AND "exists" AS combined
    FROM ({DECODE_MESSAGES})
)
SELECT search_name, msg_offset, unit_id
FROM tested UNPIVOT (hit FOR search_name IN ("all", ids, words, "range", "exists", combined))
WHERE hit"""


def _explode_tags_sql(posts: str) -> str:
    return f"""
    SELECT * FROM (SELECT *, unnest(hashtags) AS hashtag FROM ({posts})) WHERE hashtag <> ''"""


TRENDING_HASHTAGS = f"""
WITH counts AS (
    SELECT {utc_date("ts")} AS post_day, hashtag, count(*) AS count
    FROM ({_explode_tags_sql(_CURRENT_POSTS)}) GROUP BY ALL
), rises AS (
    SELECT today.*, coalesce(earlier.count, 0) AS previous_count,
        today.count - previous_count AS rise
    FROM counts AS today LEFT JOIN counts AS earlier
        ON earlier.hashtag = today.hashtag AND earlier.post_day = today.post_day - 1
)
SELECT post_day, hashtag,
    (row_number() OVER (PARTITION BY post_day ORDER BY rise DESC, hashtag))::INTEGER AS tag_rank,
    count, previous_count, rise
FROM rises WHERE rise > 0 QUALIFY tag_rank <= 20"""

UPSERT_RESULTS = f"""
WITH runs AS (
    SELECT hashtag, count(*) AS count, {utc_date("ts")} AS run_day
    FROM ({_explode_tags_sql(DECODE_MESSAGES)}) GROUP BY hashtag, run_day
    QUALIFY row_number() OVER (PARTITION BY run_day ORDER BY count(*) DESC, hashtag) <= 20
)
SELECT 'upsert' AS write_mode, * FROM runs
QUALIFY run_day = max(run_day) OVER (PARTITION BY hashtag)
UNION ALL SELECT 'replace', * FROM runs QUALIFY run_day = max(run_day) OVER ()"""

_STORED_POSTS = """
SELECT * REPLACE (list_filter(
    regexp_extract_all(coalesce(hashtags, ''), '''(?s)(.*?)''', 1), lambda tag: tag <> ''
) AS hashtags) FROM stored_posts"""

_STORED_TAGS = _explode_tags_sql(_STORED_POSTS)

_DIFFERING = ", ".join(
    f"if(sent.{name} IS DISTINCT FROM kept.{name}, '{name}', NULL)"
    for name in "gender tweet_text hashtags tweet_count tweet_location normalized_location".split()
)

RECONCILE_POSTS = f"""
WITH sent AS (
    SELECT * REPLACE (coalesce(hashtags, []) AS hashtags), text AS tweet_text
    FROM ({_CURRENT_POSTS})
), compared AS (
    SELECT coalesce(sent.unit_id, kept.unit_id) AS unit_id, msg_offset,
        CASE WHEN kept.unit_id IS NULL THEN 'missing' WHEN msg_offset IS NULL THEN 'unsent' END
            AS alone,
        if(alone IS NULL, list_filter([{_DIFFERING}], lambda x: x IS NOT NULL), []) AS differing
    FROM sent FULL JOIN ({_STORED_POSTS}) AS kept ON sent.unit_id = kept.unit_id
)
SELECT unit_id, coalesce(alone, if(differing = [], 'current', 'stale')) AS finding, msg_offset,
    differing
FROM compared"""

SCAN_TABLE = f"""
SELECT unit_id, gender, tweet_text, hashtags, {integer("tweet_count")} AS tweet_count,
    tweet_location, normalized_location AS country
FROM ({_STORED_POSTS})"""

COUNT_ROWS = """
SELECT 'all' AS counted_by, NULL::VARCHAR AS term, count(*) AS n_rows FROM stored_posts
UNION ALL SELECT 'limited', NULL, count(*) FROM (SELECT 1 FROM stored_posts LIMIT 10000)
UNION ALL SELECT 'gender', gender, count(*) FROM stored_posts GROUP BY ALL
UNION ALL
SELECT 'normalized_location', normalized_location, count(*) FROM stored_posts GROUP BY ALL"""

PARSE_STORED_TAGS = rf"""
SELECT unit_id, parsed.hashtags AS tags, regexp_extract_all(
    regexp_replace(coalesce(printed.hashtags, ''), '[\[\]]', '', 'g'), '[^,]+') AS old_tokens
FROM stored_posts AS printed JOIN ({_STORED_POSTS}) AS parsed USING (unit_id)"""

TRUNCATE_BYTES = """
SELECT unit_id, list_filter(
        list_transform(range(65), lambda size: left(tweet_text, size)),
        lambda start: strlen(start) <= 64)[-1] AS short_text,
    strlen(short_text)::INTEGER AS n_bytes, short_text <> tweet_text AS was_cut
FROM stored_posts"""

HASHTAG_COUNTS = f"""
SELECT hashtag, count(*) AS count, count(DISTINCT unit_id) AS posts,
    count(DISTINCT normalized_location) FILTER ({has_content("normalized_location")}) AS countries
FROM ({_STORED_TAGS}) GROUP BY ALL"""

TOP_HASHTAGS = f"""
SELECT hashtag, count FROM ({HASHTAG_COUNTS}) ORDER BY count DESC, hashtag LIMIT 20"""

HASHTAGS_BY_COUNTRY = f"""
SELECT normalized_location AS country, hashtag,
    (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, hashtag))::INTEGER AS tag_rank,
    count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY country) AS tag_share
FROM ({_STORED_TAGS}) WHERE {has_content("normalized_location")}
GROUP BY country, hashtag QUALIFY tag_rank <= 20"""

HASHTAG_PAIRS = f"""
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY hashtag) AS posts
    FROM (SELECT DISTINCT unit_id, hashtag FROM ({_STORED_TAGS}))
)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts,
    a.posts AS posts_a, b.posts AS posts_b
FROM uses AS a JOIN uses AS b ON a.unit_id = b.unit_id AND a.hashtag < b.hashtag GROUP BY ALL"""

TOP_MENTIONS = f"""
SELECT mention, count(*) AS count, count(DISTINCT unit_id) AS posts
FROM (SELECT unit_id, unnest({mentions("tweet_text")}) AS mention FROM stored_posts)
GROUP BY ALL ORDER BY count DESC, mention LIMIT 20"""


def location_sums_sql(posts: str) -> str:
    """Build SQL that sums `tweet_count` per non-blank country over the `posts` subquery."""
    return f"""
    SELECT normalized_location AS tweet_location,
        sum({integer("posts.tweet_count")})::BIGINT AS tweet_count
    FROM ({posts}) AS posts WHERE {has_content("normalized_location")} GROUP BY ALL"""


LOCATION_TOTALS = location_sums_sql(_STORED_POSTS)

SNAPSHOT_TOTALS = f"""
WITH results(collection_name, term, total) AS (
    SELECT 'hashtagcount', * FROM ({TOP_HASHTAGS})
    UNION ALL SELECT 'tweetcount', * FROM ({LOCATION_TOTALS})
)
SELECT collection_name, {_POLL_TIME} + to_minutes(poll) AS polled_at, term, total,
    poll = 2 AS is_latest
FROM (SELECT *, unnest([0, 1, 2]) AS poll FROM results)"""

REJECT_REPORT = f"""
SELECT 'read' AS stage, record_id::VARCHAR AS source_key, 'short_record' AS reason
FROM ({_RAW_RECORDS}) WHERE len(fields) < 26
UNION ALL SELECT 'store', msg_offset::VARCHAR, if(document IS NULL, 'not_object', 'missing_id')
FROM ({_PARSED_MESSAGES}) WHERE NOT has_id
UNION ALL SELECT 'describe', unit_id, 'null_text' FROM stored_posts WHERE tweet_text IS NULL"""

STORE_MESSAGES = f"""
WITH sent AS ({_CURRENT_POSTS})
SELECT * FROM ({_STORED_POSTS}) ANTI JOIN sent USING (unit_id)
UNION ALL
SELECT unit_id, gender, text, hashtags, tweet_count, tweet_location, normalized_location
FROM sent"""

RELAY_MESSAGES = "SELECT msg_offset, payload FROM post_messages"

PUBLISH_CHANNEL = """
SELECT 'tweet' AS channel, payload, count(*) AS deliveries
FROM post_messages WHERE payload IS NOT NULL GROUP BY ALL"""

INDEX_MESSAGES = f"""
SELECT msg_offset, ts, {utc_date("ts")} AS index_day,
    * EXCLUDE (msg_offset, ts, payload, document, has_id),
    if(document IS NULL, payload, NULL) AS unparsed
FROM ({_PARSED_MESSAGES}) WHERE payload IS NOT NULL"""

INDEX_BOTH_FEEDS = f"""
SELECT feed, ts, unit_id, gender, text, tweet_text, hashtags, tweet_count, tweet_location,
    normalized_location, user_timezone
FROM (
    SELECT 'live' AS feed, * FROM ({_PARSED_MESSAGES}) WHERE document IS NOT NULL
    UNION ALL BY NAME SELECT 'poll' AS feed, {_POLL_TIME} AS ts, * FROM ({_STORED_POSTS}))"""

STREAM_TOTALS = f"""
SELECT 'hashtag' AS kind, hashtag AS term, count(*) AS total
FROM ({_explode_tags_sql(_CURRENT_POSTS)}) GROUP BY ALL
UNION ALL SELECT 'location', * FROM ({location_sums_sql(_CURRENT_POSTS)})"""

STREAM_HISTOGRAM = f"""
SELECT {floor_time("ts", 3600)} AS bucket_start, count(*) AS messages
FROM post_messages WHERE payload IS NOT NULL GROUP BY ALL"""
