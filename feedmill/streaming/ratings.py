"""Streaming tables built from a ratings feed with late, out-of-order and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.dates import monday_of, utc_day
from feedmill.operators.joins import broadcast_if_small, join_dimension
from feedmill.operators.runs import with_run_start
from feedmill.plans.movies.feed import RATINGS, TITLES, current_titles
from feedmill.plans.movies.popularity import most_rated
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources.lines import stream_lines
from feedmill.streaming.runner import (
    DELETE,
    MAX_BATCH_BYTES,
    append_deduplicated,
    merge_stream,
)

_SESSION_GAP_SECONDS = 1800
_SESSION_SCHEMA = (
    "user_id bigint, first_second bigint, last_second bigint, rating_count bigint"
)

_MOVIES_PER_WEEK = 10
_WEEK_SCHEMA = (
    "week_start date, place int, movie_id bigint, title string, rating_count bigint"
)


def _stream_ratings(
    spark: SparkSession, landing: str, max_batch_bytes: int
) -> DataFrame:
    ratings = RATINGS.records(stream_lines(spark, landing, max_batch_bytes))
    return ratings.select([field.name for field in RATINGS.fields])


def stream_distinct_ratings(
    spark: SparkSession,
    landing: str,
    folder: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Append ratings, deduplicating them regardless of how far apart the duplicates arrive."""
    return append_deduplicated(
        _stream_ratings(spark, landing, max_batch_bytes), folder, "rated_second"
    )


def stream_rating_sessions(
    spark: SparkSession,
    landing: str,
    folder: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Sessionize each user's ratings using a 30-minute inactivity gap."""
    ratings = _stream_ratings(spark, landing, max_batch_bytes).select(
        "user_id", "rated_second"
    )
    key_cols = ["user_id", "first_second"]
    return merge_stream(ratings, folder, _SESSION_SCHEMA, key_cols, _merge_sessions)


def _merge_sessions(ratings: DataFrame, sessions: KeyedTable) -> DataFrame:
    """Return upserts for new, extended or merged sessions, and deletes for those they supersede."""
    rated_second = F.col("rated_second")
    # Ratings in the same 30-minute bucket share a session, so even a hot user has few intervals.
    new_intervals = (
        ratings.groupBy(
            "user_id", F.floor(rated_second / _SESSION_GAP_SECONDS).alias("slot")
        )
        .agg(
            F.min(rated_second).alias("first_second"),
            F.max(rated_second).alias("last_second"),
            F.count("*").alias("rating_count"),
            F.lit(True).alias("is_new"),
        )
        .drop("slot")
    )
    cutoff = F.zeroifnull(F.min(rated_second)) - _SESSION_GAP_SECONDS
    batch_cutoff, row_count = ratings.agg(cutoff, F.count("*")).first()
    user_cutoffs = broadcast_if_small(
        ratings.groupBy("user_id").agg(cutoff).toDF("rater", "reach"), row_count
    )

    def filter_merge_candidates(existing: DataFrame) -> DataFrame:
        recent = existing.filter(F.col("last_second") >= batch_cutoff)
        return recent.join(
            user_cutoffs,
            F.expr("user_id = rater AND last_second >= reach"),
            "left_semi",
        )

    intervals = with_run_start(
        new_intervals.unionByName(
            sessions.read(filter_merge_candidates).withColumn("is_new", F.lit(False))
        ),
        "user_id",
        F.col("first_second"),
        F.col("last_second"),
        _SESSION_GAP_SECONDS,
    )
    upserts = (
        intervals.groupBy("user_id", F.col("run_start").alias("first_second"))
        .agg(
            F.max("last_second").alias("last_second"),
            F.sum("rating_count").alias("rating_count"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
    )
    deletes = intervals.filter(
        ~F.col("is_new") & (F.col("first_second") > F.col("run_start"))
    )
    return upserts.unionByName(deletes.drop("run_start")).withColumn(
        DELETE, ~F.col("is_new")
    )


def stream_weekly_top_movies(
    spark: SparkSession,
    landing: str,
    folder: str,
    titles_path: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain the ten most-rated movies per week, updating past weeks when ratings arrive late.

    Counts only increase, so a week's new ranking can be computed from its previous ranking and the
    movies whose counts changed in the batch. The week's other movies are never read.
    """
    week_start = monday_of(utc_day(F.col("rated_second"))).alias("week_start")
    counts = (
        _stream_ratings(spark, landing, max_batch_bytes)
        .groupBy(week_start, "movie_id")
        .agg(F.count("*").alias("rating_count"))
    )
    titles = current_titles(TITLES.read(spark, titles_path)).select("movie_id", "title")
    titles = storage.materialize(titles)

    def compute_weekly_rankings(
        updated_counts: DataFrame, rankings: KeyedTable
    ) -> DataFrame:
        affected_weeks = updated_counts.select("week_start").distinct()
        previous_top = rankings.read(
            lambda df: df.join(affected_weeks, "week_start", "left_semi")
        )
        candidates = (
            updated_counts.unionByName(previous_top.select(updated_counts.columns))
            .groupBy("week_start", "movie_id")
            .agg(F.max("rating_count").alias("rating_count"))
        )
        top_movies = most_rated(candidates, _MOVIES_PER_WEEK, per=("week_start",))
        return join_dimension(top_movies, titles, "movie_id")

    return merge_stream(
        counts, folder, _WEEK_SCHEMA, ["week_start", "place"], compute_weekly_rankings
    )
