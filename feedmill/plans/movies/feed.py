"""Record layouts for the rating and title feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.parsing import integer, pipe_fields, white_space_integers
from feedmill.operators.latest import latest_per_key
from feedmill.sources.records import Field, RecordLayout

STARS = (1, 5)

# Counting ratings only needs the movie id, so this layout accepts lines with other invalid fields.
RATED_MOVIES = RecordLayout(
    "rating_lines", white_space_integers, (Field("movie_id", 1),)
)
RATINGS = RecordLayout(
    "rating_lines",
    white_space_integers,
    (
        Field("user_id", 0),
        Field("movie_id", 1),
        Field("stars", 2, lambda stars: stars.try_cast("int"), STARS),
        Field("rated_second", 3, bounds=(0, 4_000_000_000)),
    ),
    extra_fields_allowed=False,
)
TITLES = RecordLayout(
    "movie_lines",
    pipe_fields,
    (
        Field("movie_id", 0, integer),
        Field("title", 1),
        Field("genres", 3, required=False),
    ),
)


def read_latest_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest rating per user and movie, breaking timestamp ties by highest line number."""
    keys = ["user_id", "movie_id"]
    latest = latest_per_key(
        RATINGS.read(spark, path), keys, ["rated_second", "line_no"]
    )
    return latest.select(*keys, "stars")


def is_held_out() -> Column:
    """Return whether a rating is in the deterministic 20% holdout set reserved for evaluation."""
    return (F.col("user_id") + F.col("movie_id")) % 5 == 0


def current_titles(title_records: DataFrame) -> DataFrame:
    """Deduplicate titles, keeping the latest valid record for each movie id."""
    return latest_per_key(title_records.drop("file_name"), ["movie_id"], ["line_no"])
