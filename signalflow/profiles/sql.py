"""Independent DuckDB SQL implementations of the profile queries, used to cross-check results."""

from signalflow.functions.sql import integer, utc_date

_QUERY_TIME = "TIMESTAMPTZ '2024-03-09 00:00:00+00'"
_EXPIRY = "if(ttl_seconds > 0, write_time + to_seconds(ttl_seconds), NULL)"
_CHANGES = "SELECT DISTINCT * FROM profile_changes"

SELECT_ROWS = """
SELECT profile_id, display_name AS shown_name, followers, address.city,
    themes[-1].map_value AS theme
FROM (SELECT *, list_filter(settings, lambda s: s.map_key = 'theme') AS themes FROM user_profiles)
WHERE status IN ('active', 'idle') AND followers > 20 AND 'music' IN topics AND len(themes) > 0"""

ORDERED_PAGE = """
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY status NULLS LAST, joined_at DESC NULLS LAST,
        profile_id, is_cursor) AS place
    FROM (
        SELECT profile_id, status, joined_at, handle, false AS is_cursor FROM user_profiles
        UNION ALL SELECT 0, 'active', TIMESTAMPTZ '2018-01-01 00:00:00+00', NULL, true)
)
SELECT (place - (SELECT place FROM placed WHERE is_cursor))::INTEGER AS row_no,
    profile_id, status, joined_at, handle
FROM placed WHERE row_no BETWEEN 1 AND 100"""

DISTINCT_KEYS = "SELECT DISTINCT profile_id, cell_name FROM profile_changes"

SLICE_PARTITIONS = f"""
SELECT profile_id,
    (row_number() OVER (PARTITION BY profile_id ORDER BY write_time DESC, change_id DESC))::INTEGER
        AS row_no,
    change_id, write_time, op
FROM ({_CHANGES})
WHERE write_time BETWEEN '2024-02-25 00:00:00+00' AND '2024-03-01 00:00:00+00'
    OR write_time BETWEEN '2024-03-05 00:00:00+00' AND '2024-03-06 00:00:00+00'
QUALIFY row_no <= 5"""

_NEWEST_SETS = f"""
SELECT * FROM ({_CHANGES}) WHERE op = 'set' AND cell_name IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY profile_id, cell_name ORDER BY write_time DESC, change_id DESC) = 1"""

_WINNERS = f"""
SELECT profile_id, cell_name, if(write_time IS NULL, stored_value, new_value) AS cell_value,
    write_time, ttl_seconds
FROM (
    SELECT profile_id, unnest(['display_name', 'status', 'tier']) AS cell_name,
        unnest([display_name, status, tier]) AS stored_value
    FROM user_profiles)
FULL JOIN ({_NEWEST_SETS}) USING (profile_id, cell_name)
WHERE cell_name IN ('display_name', 'status', 'tier')"""

_VISIBLE = f"""
SELECT * FROM ({_WINNERS}) AS cell WHERE cell_value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM profile_changes AS removal
    WHERE op = 'delete' AND removal.profile_id = cell.profile_id
        AND coalesce(removal.cell_name = cell.cell_name, true)
        AND coalesce(removal.write_time >= cell.write_time, true))"""

MERGE_UPDATES = f"""
SELECT profile_id,
    max(cell_value) FILTER (cell_name = 'display_name') AS display_name,
    max(write_time) FILTER (cell_name = 'display_name') AS display_name_time,
    max(cell_value) FILTER (cell_name = 'status') AS status,
    max(write_time) FILTER (cell_name = 'status') AS status_time,
    max(cell_value) FILTER (cell_name = 'tier') AS tier,
    max(write_time) FILTER (cell_name = 'tier') AS tier_time
FROM ({_WINNERS}) GROUP BY profile_id"""

APPLY_DELETES = (
    f"SELECT profile_id, cell_name, cell_value, write_time FROM ({_VISIBLE})"
)

STREAM_PROFILE_TABLE = f"""
SELECT profile_id, max(cell_value) FILTER (cell_name = 'display_name') AS display_name,
    max(cell_value) FILTER (cell_name = 'status') AS status,
    max(cell_value) FILTER (cell_name = 'tier') AS tier
FROM ({_VISIBLE}) WHERE ({_EXPIRY} <= {_QUERY_TIME}) IS NOT TRUE GROUP BY profile_id"""

EXPIRE_CELLS = f"""
SELECT profile_id, cell_name, new_value AS cell_value,
    (epoch_us({_EXPIRY}) - epoch_us({_QUERY_TIME})) // 1000000 AS seconds_left
FROM ({_NEWEST_SETS}) WHERE new_value IS NOT NULL AND ({_EXPIRY} <= {_QUERY_TIME}) IS NOT TRUE"""

FOLD_COUNTERS = f"""
SELECT profile_id, cell_name, sum(delta)::BIGINT AS total, count(*) AS increments
FROM ({_CHANGES}) WHERE op = 'increment' AND cell_name IS NOT NULL AND delta IS NOT NULL
GROUP BY ALL"""

UPDATE_COLLECTIONS = f"""
WITH RECURSIVE edits AS (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY write_time, change_id) AS turn
    FROM ({_CHANGES})
    WHERE op SIMILAR TO 'list_(append|prepend|set)|set_(add|remove)|map_(put|delete)'
), replay(profile_id, step, links, topics, settings) AS (
    SELECT profile_id, 0,
        list_filter(coalesce(links, []), lambda link: link IS NOT NULL), coalesce(topics, []),
        list_filter(entries, lambda s, place:
            s.map_key NOT IN list_transform(entries[place + 1:], lambda later: later.map_key))
    FROM (
        SELECT *, list_filter(coalesce(settings, []),
            lambda s: s.map_key IS NOT NULL AND s.map_value IS NOT NULL) AS entries
        FROM user_profiles FULL JOIN (SELECT DISTINCT profile_id FROM edits) USING (profile_id))
    UNION ALL
    SELECT replay.profile_id, step + 1,
        CASE WHEN new_value IS NULL THEN links
            WHEN op = 'list_append' THEN links || [new_value]
            WHEN op = 'list_prepend' THEN [new_value] || links
            WHEN op = 'list_set' THEN list_transform(
                links, lambda link, place: if(place - 1 = list_index, new_value, link))
            ELSE links END,
        CASE op WHEN 'set_add' THEN topics || [new_value]
            WHEN 'set_remove' THEN list_filter(topics, lambda t: t IS DISTINCT FROM new_value)
            ELSE topics END,
        CASE WHEN map_key IS NULL THEN settings
            WHEN op = 'map_delete' THEN list_filter(settings, lambda s: s.map_key <> map_key)
            WHEN op = 'map_put' AND new_value IS NOT NULL
            THEN list_filter(settings, lambda s: s.map_key <> map_key)
                || [struct_pack(map_key, map_value := new_value)]
            ELSE settings END
    FROM replay JOIN edits ON edits.profile_id = replay.profile_id AND turn = step + 1
)
SELECT profile_id, links, list_sort(list_distinct(topics)) AS topics,
    list_sort(settings) AS settings
FROM replay QUALIFY step = max(step) OVER (PARTITION BY profile_id)"""

CONDITIONAL_UPSERT = f"""
WITH RECURSIVE writes AS (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY change_id) AS turn
    FROM ({_CHANGES}) WHERE op IN ('insert_if_absent', 'update_if_exists', 'update_if_equal')
), replay(profile_id, step, change_id, applied, present, status_before, status_after) AS (
    SELECT DISTINCT writes.profile_id, 0, NULL::BIGINT, false,
        user_profiles.profile_id IS NOT NULL, NULL::VARCHAR, status
    FROM writes LEFT JOIN user_profiles ON writes.profile_id = user_profiles.profile_id
    UNION ALL
    SELECT replay.profile_id, step + 1, writes.change_id, CASE op
            WHEN 'insert_if_absent' THEN NOT present WHEN 'update_if_exists' THEN present
            ELSE present AND status_after IS NOT DISTINCT FROM expected END AS applies,
        present OR applies, status_after, if(applies, new_value, status_after)
    FROM replay JOIN writes ON writes.profile_id = replay.profile_id AND turn = step + 1
)
SELECT change_id, profile_id, applied, status_before, status_after FROM replay WHERE step > 0"""

CONFORM_TABLE = f"""
SELECT profile_id, handle AS login_name, followers::BIGINT AS followers,
    balance::DECIMAL(20, 4) AS balance, {utc_date("joined_at")} AS joined_on,
    {integer("address.zip", "INTEGER")} AS zip, NULL::VARCHAR AS email, topics
FROM user_profiles"""

MERGE_WIDE_TABLE = """
WITH log(profile_id, part, item, value, written, place, deleted) AS (
    SELECT profile_id,
        CASE WHEN op LIKE 'map%' THEN 'settings' WHEN op LIKE 'set_%' THEN 'topics'
            ELSE 'static' END,
        CASE WHEN op LIKE 'map%' THEN map_key WHEN op LIKE 'set_%' THEN new_value ELSE 'status' END,
        if(op IN ('map_put', 'set'), new_value, NULL), epoch_us(write_time), change_id,
        op IN ('delete', 'map_delete', 'set_remove')
    FROM profile_changes WHERE op IN ('map_put', 'map_delete', 'set_add', 'set_remove')
        OR op IN ('set', 'delete') AND cell_name = 'status'
    UNION ALL SELECT profile_id, 'static', unnest(['status', 'followers']),
        unnest([status, followers::VARCHAR]), NULL, 0, false FROM user_profiles
    UNION ALL SELECT profile_id, 'topics', unnest(topics), NULL, NULL, 0, false FROM user_profiles
    UNION ALL SELECT profile_id, 'settings', entry.map_key, entry.map_value, NULL, place, false
    FROM (
        SELECT profile_id, unnest(settings) AS entry, generate_subscripts(settings, 1) AS place
        FROM user_profiles)
), winners AS (
    SELECT * FROM log WHERE item IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY profile_id, part, item
        ORDER BY written DESC NULLS LAST, deleted DESC, place DESC) = 1
), alive AS (
    SELECT * FROM winners WHERE NOT deleted AND NOT EXISTS (
        SELECT 1 FROM profile_changes AS wipe
        WHERE wipe.profile_id = winners.profile_id AND op = 'delete' AND cell_name IS NULL
            AND coalesce(written <= epoch_us(write_time), true))
), statics AS (
    SELECT profile_id, max(value) FILTER (item = 'status') AS status,
        (max(value) FILTER (item = 'followers'))::INTEGER AS followers
    FROM alive WHERE part = 'static' AND value IS NOT NULL GROUP BY profile_id
)
SELECT profile_id, part AS collection_name, item, value AS item_value, status, followers
FROM (SELECT * FROM alive WHERE part <> 'static') FULL JOIN statics USING (profile_id)"""
