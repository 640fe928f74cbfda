"""DuckDB reference queries for the feed inspection jobs."""

from feedmill.plans.movies.sql import RATINGS
from feedmill.plans.sql_terms import (
    COMMA_FIELDS,
    LINE,
    PIPE_FIELDS,
    WHITE_SPACE_FIELDS,
    integer,
    json_members,
    number,
)


def _line_validation_sql(feed: str, fields: str, width: int, *values: str) -> str:
    is_valid = " AND ".join(f"{value} IS NOT NULL" for value in values)
    return f"""
        SELECT '{feed}' AS feed, file_name, line_no,
            if(len(f) < {width}, 'short', if({is_valid}, 'good', 'bad')) AS state
        FROM (SELECT *, {fields} AS f FROM {feed})"""


_VALIDATED_LINES = " UNION ALL ".join(
    (
        _line_validation_sql("order_lines", COMMA_FIELDS, 3, number("f[3]")),
        _line_validation_sql(
            "friend_lines", COMMA_FIELDS, 4, *map(integer, ("f[1]", "f[3]", "f[4]"))
        ),
        _line_validation_sql("weather_lines", COMMA_FIELDS, 4, number("f[4]")),
        _line_validation_sql("rating_lines", WHITE_SPACE_FIELDS, 2, integer("f[2]")),
        _line_validation_sql("movie_lines", PIPE_FIELDS, 2, integer("f[1]")),
    )
)

FEED_VALIDATION_REPORT = f"""
    SELECT feed, file_name, count(*) FILTER (state = 'good') AS good_lines,
        count(*) FILTER (state = 'short') AS short_lines,
        count(*) FILTER (state = 'bad') AS bad_number_lines,
        min(line_no) FILTER (state <> 'good') AS first_bad_line_no
    FROM ({_VALIDATED_LINES}) GROUP BY ALL"""

JSON_SCHEMA_CENSUS = f"""
    SELECT feed, key AS field_name, kind AS json_type, count(*) AS record_count,
        count(*) FILTER (kind <> 'null') OVER (PARTITION BY feed, key) > 1 AS is_mixed
    FROM (
        SELECT 'people' AS feed, * FROM {json_members("people_json_lines")}
        UNION ALL SELECT 'videos', * FROM {json_members("video_json_lines")})
    GROUP BY feed, key, kind"""

RESENT_LINES = f"""
    SELECT file_name, count(*) AS lines, count(*) FILTER (nth > 1) AS resent_lines
    FROM (
        SELECT file_name, row_number() OVER (PARTITION BY {LINE} ORDER BY line_no) AS nth
        FROM rating_lines WHERE {LINE} <> '')
    GROUP BY file_name"""

RATING_LATENESS = f"""
    SELECT days_late, count(*) AS rating_count
    FROM (
        SELECT (max(rated_at::DATE) OVER (ORDER BY line_no) - rated_at::DATE)::INT AS days_late
        FROM {RATINGS})
    GROUP BY days_late"""
