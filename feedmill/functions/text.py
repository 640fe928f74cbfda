"""Tokenize text into words."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pieces(text: Column) -> Column:
    """Remove periods and split on single spaces, keeping empty tokens."""
    return F.split(F.replace(text, F.lit("."), F.lit("")), " ")


def words(text: Column) -> Column:
    """Return the non-empty tokens, preserving case and all punctuation except periods."""
    return F.array_remove(pieces(text), "")


def terms(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens for use as model features."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
