"""Split text into sentences by applying a Python function to each line."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators.custom import flat_map_rows
from feedmill.plans.words import TEXT_FEED
from feedmill.sources.lines import assign_line_numbers, read_lines

_SENTENCE_SCHEMA = "line_no bigint, sentence_no int, sentence string, char_count int"


def split_sentences(spark: SparkSession, path: str) -> DataFrame:
    """Split lines on periods, trim spaces and return one row per non-empty sentence."""
    lines_df = assign_line_numbers(
        read_lines(spark, path, TEXT_FEED).select("line_no", "line")
    )
    return flat_map_rows(lines_df, _split_sentences, _SENTENCE_SCHEMA)


def _split_sentences(line_no: int, line: str) -> Iterator[tuple[int, int, str, int]]:
    stripped = (segment.strip(" ") for segment in line.split("."))
    for sentence_no, sentence in enumerate(filter(None, stripped), start=1):
        yield line_no, sentence_no, sentence, len(sentence)
