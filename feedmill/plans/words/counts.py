"""Word and bigram frequency counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.text import pieces, words
from feedmill.operators.frequent_items import frequent_items
from feedmill.operators.joins import join_aggregate
from feedmill.plans.words import TEXT_FEED
from feedmill.sources.lines import read_lines


def count_words(lines_df: DataFrame) -> DataFrame:
    """Count space-delimited tokens, including empty ones, in a batch or streaming DataFrame."""
    return (
        lines_df.select(F.explode(pieces(F.col("line"))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )


def word_count(spark: SparkSession, path: str) -> DataFrame:
    """Return word counts in ascending order of frequency.

    The secondary sort on the word avoids skew from the many words that occur only once.
    """
    counts_df = count_words(read_lines(spark, path, TEXT_FEED))
    return counts_df.select("occurrences", "word").sort("occurrences", "word")


def word_pair_counts(spark: SparkSession, path: str) -> DataFrame:
    """Count bigrams within lines, with each one's share of the bigrams that have its first word."""
    line_words = F.col("words")
    pair_count = F.greatest(F.size(line_words) - 1, F.lit(0))
    bigrams = F.arrays_zip(
        *(F.slice(line_words, start, pair_count) for start in (1, 2))
    )
    # Words contain no spaces, so a pair can be encoded as one string to reduce shuffle size.
    pairs_df = (
        read_lines(spark, path, TEXT_FEED)
        .select(words(F.col("line")).alias("words"))
        .select(F.inline(bigrams).alias("first_word", "second_word"))
        .groupBy(F.concat_ws(" ", "first_word", "second_word").alias("pair"))
        .agg(F.count("*").alias("occurrences"))
    )
    first, second = (F.substring_index("pair", " ", side) for side in (1, -1))
    # Unlike a window, a join can split a skewed key (a very common word) across several tasks.
    totals_df = pairs_df.groupBy(first.alias("first_word")).agg(
        F.sum("occurrences").alias("followers")
    )
    return join_aggregate(
        pairs_df, totals_df, ["first_word"], on=first == F.col("first_word")
    ).select(
        "first_word",
        second.alias("second_word"),
        "occurrences",
        (F.col("occurrences") / F.col("followers")).alias("follow_share"),
    )


def approx_frequent_words(
    spark: SparkSession, path: str, min_share: float = 0.001
) -> DataFrame:
    """Find the words that make up at least `min_share` of a text, in one pass and fixed memory."""
    lines_df = read_lines(spark, path, TEXT_FEED)
    words_df = lines_df.select(F.explode(words(F.col("line"))).alias("word"))
    return frequent_items(words_df, "word", min_share).toDF(
        "word", "approx_occurrences", "total_words"
    )
