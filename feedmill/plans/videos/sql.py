"""DuckDB reference queries for the video jobs."""

from feedmill.plans.sql_terms import integer, iso_date, json_members, json_records
from feedmill.plans.videos.curated import CURATED_MAPPING

_CHART = "(FROM trending_videos WHERE video_id IS NOT NULL)"

_ISO_TRENDING_DATE = (
    r"regexp_replace(trending_date, '^(..)\.(..)\.(..)$', '20\1-\3-\2')"
)

DATED_CHART = f"""(
    SELECT *, {iso_date(_ISO_TRENDING_DATE)} AS chart_day FROM {_CHART}
    WHERE length(trending_date) = 8 AND chart_day IS NOT NULL)"""

_TAGS = f"""(
    SELECT DISTINCT video_id, lower(trim(piece, ' "')) AS tag
    FROM (SELECT video_id, unnest(string_split(tags, '|')) AS piece FROM {_CHART})
    WHERE tag <> '')"""

_VIDEO_MEMBERS = f"""
    {json_records("video_json_lines")}
    LEFT JOIN {json_members("video_json_lines")} USING (line_no)"""

_TEXT = "(value ->> '$')"
_JSON_VALUE_AS = {
    "string": f"if(kind = 'string', {_TEXT}, NULL)",
    "long": f"""CASE kind WHEN 'string' THEN {integer(_TEXT)} WHEN 'long' THEN {_TEXT}::BIGINT
        WHEN 'double' THEN try_cast(trunc({_TEXT}::DOUBLE) AS BIGINT) END""",
    "boolean": f"CASE lower({_TEXT}) WHEN 'true' THEN true WHEN 'false' THEN false END",
}


def _choice_struct_sql(key: str) -> str:
    return f"""any_value({{
        'as_long': if(kind = 'long', {_TEXT}::BIGINT, NULL),
        'as_double': if(kind = 'double', {_TEXT}::DOUBLE, NULL),
        'as_string': if(kind = 'string', {_TEXT}, NULL),
        'as_boolean': if(kind = 'boolean', {_TEXT}::BOOLEAN, NULL),
        'as_json': if(kind IN ('array', 'object'), value::VARCHAR, NULL)
    }}) FILTER (key = '{key}' AND kind <> 'null') AS {key}"""


CURATED_COLUMNS = ", ".join(
    f"{field.source} AS {field.target}" for field in CURATED_MAPPING
)

CURATED_VIDEOS = f"SELECT {CURATED_COLUMNS} FROM trending_videos"

_CURATED_MEMBERS = ", ".join(
    f"max({_JSON_VALUE_AS[field.source_type]}) FILTER (key = '{field.source}') AS {field.target}"
    for field in CURATED_MAPPING
)

CURATED_VIDEO_RECORDS = (
    f"SELECT {_CURATED_MEMBERS} FROM {_VIDEO_MEMBERS} GROUP BY line_no"
)

MIXED_TYPES_TO_STRUCT = f"""
    SELECT line_no, {_choice_struct_sql("category_id")}, {_choice_struct_sql("views")}, {_choice_struct_sql("likes")},
        {_choice_struct_sql("comments_disabled")}
    FROM {_VIDEO_MEMBERS} GROUP BY line_no"""

POPULATED_FIELDS = """
    SELECT field_path, filled_rows,
        filled_rows > 0 OR NOT EXISTS (FROM trending_videos) AS kept
    FROM (
        SELECT count(COLUMNS(* EXCLUDE thumbnail)), count(thumbnail.link) AS "thumbnail.link",
            count(thumbnail.width) AS "thumbnail.width",
            count(thumbnail.checksum) AS "thumbnail.checksum"
        FROM trending_videos)
    UNPIVOT (filled_rows FOR field_path IN (COLUMNS(*)))"""

VIDEO_VIEW_GAINS = f"""
    SELECT *, (chart_day - lag(chart_day) OVER by_day)::INT AS days_since_previous,
        views - lag(views) OVER by_day AS view_gain
    FROM (
        SELECT video_id, chart_day, max(views) AS views FROM {DATED_CHART}
        WHERE views IS NOT NULL GROUP BY ALL)
    WINDOW by_day AS (PARTITION BY video_id ORDER BY chart_day)"""

TOP_VIDEOS_PER_CATEGORY_DAY = f"""
    SELECT chart_day, category_id,
        row_number() OVER (
            PARTITION BY chart_day, category_id ORDER BY max(views) DESC, video_id)::INT AS place,
        video_id, max(views) AS views
    FROM {DATED_CHART} WHERE views IS NOT NULL
    GROUP BY chart_day, category_id, video_id QUALIFY place <= 3"""

CHANNEL_ENGAGEMENT = f"""
    SELECT channel_title, count(*) AS videos, sum(views)::BIGINT AS total_views,
        sum(likes)::BIGINT AS total_likes, sum(comments)::BIGINT AS total_comments,
        total_likes / nullif(total_views, 0) AS likes_per_view
    FROM (
        SELECT channel_title, coalesce(max(views), 0) AS views, coalesce(max(likes), 0) AS likes,
            coalesce(max(comment_count), 0) AS comments
        FROM {_CHART} GROUP BY channel_title, video_id)
    GROUP BY channel_title"""

VIDEO_TIME_TO_TREND = f"""
    SELECT video_id, min(chart_day) AS first_day, count(DISTINCT chart_day) AS days_on_chart,
        min({iso_date("publish_time[1:10]")}) AS published_on,
        (first_day - published_on)::INT AS days_to_trend
    FROM {DATED_CHART} GROUP BY video_id"""

VIDEO_TAG_COUNTS = f"""
    SELECT tag, count(*) AS videos, sum(views)::BIGINT AS total_views
    FROM {_TAGS}
    JOIN (SELECT video_id, coalesce(max(views), 0) AS views FROM {_CHART} GROUP BY ALL)
        USING (video_id)
    GROUP BY tag"""

TAG_CLUSTERS = f"""
    WITH RECURSIVE
    tags AS (SELECT *, count(*) OVER (PARTITION BY tag) AS videos FROM {_TAGS}),
    links AS (
        SELECT a.tag AS one, b.tag AS other FROM tags a JOIN tags b USING (video_id)
        GROUP BY a.tag, b.tag, a.videos, b.videos
        HAVING count(*) >= 2 AND 4 * count(*) >= a.videos + b.videos - count(*)),
    reach (tag, reached) AS (
        SELECT DISTINCT tag, tag FROM tags
        UNION SELECT other, reached FROM reach JOIN links ON one = tag AND reached < other)
    SELECT tag, min(reached) AS cluster_tag,
        count(*) OVER (PARTITION BY min(reached)) AS cluster_size
    FROM reach GROUP BY tag"""

FREQUENT_TAG_SETS = f"""
    WITH RECURSIVE
    tags AS {_TAGS},
    needed AS (SELECT greatest(3, count(DISTINCT video_id) / 500) AS videos FROM trending_videos),
    sets (video_id, tag_set, last_tag, set_size, videos) AS (
        SELECT video_id, tag, tag, 1, count(*) OVER (PARTITION BY tag) FROM tags
        UNION ALL
        SELECT video_id, tag_set || '|' || tag, tag, set_size + 1,
            count(*) OVER (PARTITION BY tag_set, tag)
        FROM sets JOIN tags USING (video_id)
        WHERE tag > last_tag AND videos >= (FROM needed))
    SELECT DISTINCT tag_set, set_size, videos FROM sets
    WHERE set_size > 1 AND videos >= (FROM needed)"""

TOP_TITLE_WORDS_PER_CATEGORY = f"""
    SELECT category_id,
        row_number() OVER (
            PARTITION BY category_id ORDER BY typicality DESC, videos DESC, word)::INT AS place,
        word, videos, typicality
    FROM (
        SELECT category_id, word, count(DISTINCT video_id) AS videos,
            videos / sum(videos) OVER (PARTITION BY word) AS typicality
        FROM (
            SELECT *, unnest(string_split(lower(replace(title, '.', '')), ' ')) AS word
            FROM {_CHART})
        WHERE category_id IS NOT NULL AND word <> '' GROUP BY category_id, word)
    WHERE videos >= 3 QUALIFY place <= 10"""

VIDEO_CATEGORIES = f"""
    SELECT video_id, min(category_id) AS category_id, md5(video_id) < '3' AS is_held_out
    FROM {_CHART} GROUP BY video_id"""

VIDEO_LOG_LIKES = f"""
    SELECT video_id, ln(1.0::DOUBLE + max(likes)) AS log_likes, md5(video_id) < '3' AS is_held_out
    FROM {_CHART} WHERE NOT ratings_disabled AND views >= 0 AND likes >= 0 GROUP BY video_id"""
