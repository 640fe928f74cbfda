"""DuckDB reference queries for the member jobs."""

from feedmill.plans.sql_terms import COMMA_FIELDS, integer, json_members, json_records

_MEMBER_LINES = f"""(
    SELECT line_no, {integer("f[1]")} AS id, f[2] AS name, {integer("f[3]")} AS age,
        {integer("f[4]")} AS friends
    FROM (SELECT line_no, {COMMA_FIELDS} AS f FROM friend_lines)
    WHERE age IS NOT NULL AND friends IS NOT NULL)"""

CURRENT_MEMBERS = f"""(
    SELECT id, name, age, friends FROM {_MEMBER_LINES} WHERE id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id))"""

_NON_BRACKET_PATTERN = r"""(?:"(?:[^"\\]|\\.)*"|[^]["{}])"""
# Match the raw text of an array or object up to two levels deep, since DuckDB would minify it.
_NESTED_JSON_PATTERN = (
    rf"[\[{{](?:{_NON_BRACKET_PATTERN}|[\[{{]{_NON_BRACKET_PATTERN}*[]}}])*[]}}]"
)
_RAW_JSON_VALUE = rf"""if(
    kind IN ('array', 'object'),
    regexp_extract(record, '.*"' || key || '"\s*:\s*({_NESTED_JSON_PATTERN})', 1),
    value ->> '$')"""

_JSON_PEOPLE = f"""(
    SELECT line_no,
        max({_RAW_JSON_VALUE}) FILTER (key = 'age') AS age,
        max({_RAW_JSON_VALUE}) FILTER (key = 'id') AS id,
        max({_RAW_JSON_VALUE}) FILTER (key = 'name') AS name,
        max(kind) FILTER (key = 'name') AS name_kind
    FROM {json_records("people_json_lines")}
    LEFT JOIN {json_members("people_json_lines")} USING (line_no)
    GROUP BY line_no)"""

AVERAGE_FRIENDS_BY_AGE = f"""
    SELECT age, (total // n - (total % n < 0)::INT)::BIGINT AS average_friends
    FROM (SELECT age, sum(friends) AS total, count(*) AS n FROM {_MEMBER_LINES} GROUP BY age)"""

PEOPLE_COUNT_BY_AGE = f"""
    SELECT age, count(*) AS count FROM {_MEMBER_LINES} WHERE id IS NOT NULL
    GROUP BY age ORDER BY age"""

FRIENDS_SPREAD_BY_AGE = f"""
    SELECT age, count(*) AS people, min(friends) AS min_friends, max(friends) AS max_friends,
        avg(friends) AS mean_friends, median(friends) AS median_friends
    FROM {CURRENT_MEMBERS} GROUP BY age"""

TEENAGERS = f"""
    SELECT id, name, age, friends FROM {_MEMBER_LINES}
    WHERE id IS NOT NULL AND age BETWEEN 13 AND 19"""

PEOPLE_JSON_LOAD = f"SELECT age, id, name FROM {_JSON_PEOPLE}"

PEOPLE_MERGE = f"""
    WITH updates AS (
        SELECT {integer("j.id")} AS new_id, if(name_kind = 'string', name, NULL) AS new_name,
            {integer("j.age")} AS new_age
        FROM {_JSON_PEOPLE} j WHERE new_id IS NOT NULL
        QUALIFY line_no = max(line_no) OVER (PARTITION BY new_id))
    SELECT coalesce(id, new_id) AS id, coalesce(new_name, name) AS name,
        coalesce(new_age, age) AS age, friends,
        CASE WHEN m.id IS NULL THEN 'json' WHEN new_id IS NULL THEN 'csv' ELSE 'both' END AS origin
    FROM {CURRENT_MEMBERS} m FULL JOIN updates ON m.id = new_id"""
