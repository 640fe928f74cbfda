"""DuckDB reference queries for the movie jobs."""

from feedmill.plans.people.sql import CURRENT_MEMBERS
from feedmill.plans.sql_terms import (
    PIPE_FIELDS,
    WHITE_SPACE_FIELDS,
    integer,
    trim_whitespace,
)

_RATING_LINES = f"""(
    SELECT line_no, len(f) AS width, {integer("f[1]")} AS user_id, {integer("f[2]")} AS movie_id,
        {integer("f[3]")} AS stars, {integer("f[4]")} AS rated_second
    FROM (SELECT line_no, {WHITE_SPACE_FIELDS} AS f FROM rating_lines))"""

RATINGS = f"""(
    SELECT line_no, user_id, movie_id, stars::INT AS stars, rated_second,
        make_timestamp(rated_second * 1000000) AS rated_at
    FROM {_RATING_LINES}
    WHERE width = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL
        AND stars BETWEEN 1 AND 5 AND rated_second BETWEEN 0 AND 4000000000)"""

LATEST_RATINGS = f"""(
    SELECT user_id, movie_id, stars FROM {RATINGS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_second DESC, line_no DESC))"""

TITLES = f"""(
    FROM (
        SELECT {integer("f[1]")} AS movie_id, f[2] AS title, f[4] AS genres, line_no
        FROM (SELECT line_no, {PIPE_FIELDS} AS f FROM movie_lines))
    WHERE movie_id IS NOT NULL AND title IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id))"""

_RATING_COUNTS = f"""(
    SELECT movie_id, count(*) AS rating_count,
        row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS place
    FROM {_RATING_LINES} WHERE movie_id IS NOT NULL GROUP BY movie_id)"""

MOST_RATED_MOVIE = (
    f"SELECT rating_count, movie_id FROM {_RATING_COUNTS} WHERE place = 1"
)

TOP_TEN_MOVIES_WITH_TITLES = f"""
    SELECT place, title, rating_count FROM {_RATING_COUNTS} LEFT JOIN {TITLES} USING (movie_id)
    WHERE place <= 10 ORDER BY place"""

MOVIE_POPULARITY_RANKING = f"""
    SELECT movie_id, title, rating_count,
        rank() OVER (ORDER BY rating_count DESC) AS popularity_rank
    FROM {_RATING_COUNTS} LEFT JOIN {TITLES} USING (movie_id) ORDER BY place"""

TOP_MOVIES_PER_AGE_GROUP = f"""
    SELECT age_group,
        row_number() OVER (PARTITION BY age_group ORDER BY count(*) DESC, movie_id)::INT AS place,
        movie_id, count(*) AS rating_count
    FROM (
        SELECT movie_id, age - (age % 10 + 10) % 10 AS age_group
        FROM {RATINGS} LEFT JOIN {CURRENT_MEMBERS} ON id = user_id)
    GROUP BY age_group, movie_id QUALIFY place <= 10"""

MOVIE_RATING_SUMMARY = f"""
    SELECT movie_id, count(*) AS raters, avg(stars) AS mean_stars,
        count(*) FILTER (stars = 1) AS stars_1, count(*) FILTER (stars = 2) AS stars_2,
        count(*) FILTER (stars = 3) AS stars_3, count(*) FILTER (stars = 4) AS stars_4,
        count(*) FILTER (stars = 5) AS stars_5
    FROM {LATEST_RATINGS} GROUP BY movie_id"""

BEST_MOVIES_PER_GENRE = f"""
    SELECT genre,
        row_number() OVER (
            PARTITION BY genre ORDER BY mean_stars DESC, raters DESC, movie_id)::INT AS place,
        movie_id, title, raters, mean_stars
    FROM ({MOVIE_RATING_SUMMARY})
    JOIN (
        SELECT DISTINCT movie_id, title, {trim_whitespace("piece")} AS genre
        FROM (SELECT *, unnest(string_split(genres, ',')) AS piece FROM {TITLES})
    ) USING (movie_id)
    WHERE raters >= 10 AND genre <> '' QUALIFY place <= 10"""

SIMILAR_MOVIES = f"""
    WITH ratings AS {LATEST_RATINGS}
    SELECT movie_id,
        row_number() OVER (
            PARTITION BY movie_id
            ORDER BY round(similarity, 9) DESC, shared_raters DESC, similar_movie_id)::INT AS place,
        similar_movie_id, shared_raters, similarity
    FROM (
        SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_raters,
            sum(a.stars * b.stars) / sqrt(sum(a.stars ** 2) * sum(b.stars ** 2)) AS similarity
        FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY ALL HAVING count(*) >= 5)
    QUALIFY place <= 10"""

RATINGS_TYPED_TABLE = f"""
    SELECT user_id, movie_id, stars, rated_at, strftime(rated_at, '%Y-%m') AS rating_month
    FROM {RATINGS}"""

CURRENT_TITLES = f"SELECT movie_id, title, line_no FROM {TITLES}"

RATERS_PER_MOVIE = f"""
    SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS raters
    FROM {RATINGS} GROUP BY movie_id"""

ROLLING_ACTIVE_RATERS = f"""
    WITH visits AS (SELECT rated_at::DATE AS day, user_id FROM {RATINGS})
    SELECT d.day AS rating_day, count(*) FILTER (v.day = d.day) AS rating_count,
        count(DISTINCT user_id) FILTER (v.day = d.day) AS users_day,
        count(DISTINCT user_id) AS users_30_days
    FROM (SELECT DISTINCT day FROM visits) d JOIN visits v ON v.day BETWEEN d.day - 29 AND d.day
    GROUP BY d.day"""
