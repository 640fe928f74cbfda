"""Split lines into fields and parse them as typed values. Invalid values become null.

Spark's casts are too permissive for feed data (they accept `NaN`, `3.5d` and `2024-1-1T`), so
each value is validated against a strict pattern before casting.
"""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"
_INTEGER = r"[+-]?[0-9]{1,18}"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def without_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing occurrence of `suffix`, if present."""
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)


def trim_white_space(text: Column) -> Column:
    """Trim all leading and trailing Unicode whitespace, not just spaces."""
    return F.regexp_extract(text, rf"(?s)\A{WHITE_SPACE}*+(.*[^{WHITE_SPACE}])", 1)


def comma_fields(line: Column) -> Column:
    """Split on commas without quote handling or trimming, preserving empty fields."""
    return F.split(line, ",")


def pipe_fields(line: Column) -> Column:
    """Split on `|` without quote handling or trimming, preserving empty fields."""
    return F.split(line, r"\|")


def white_space_fields(line: Column) -> Column:
    """Split on runs of Unicode whitespace, ignoring leading and trailing whitespace."""
    return F.regexp_extract_all(line, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def white_space_integers(line: Column) -> Column:
    """Split on runs of whitespace and parse each field with `integer`.

    A fast path validates the common case, tab-separated digits, in one match and halves the time.
    """
    is_fast_path = line.rlike(r"\A[0-9]{1,18}+(?:\t[0-9]{1,18}+)*+\z")
    return F.when(is_fast_path, F.split(line, "\t").cast("array<bigint>")).otherwise(
        F.transform(white_space_fields(line), integer)
    )


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    padded_pattern = rf"\A{WHITE_SPACE}*+({pattern}){WHITE_SPACE}*+\z"
    return F.when(text.rlike(rf"\A{pattern}\z"), text.cast(data_type)).when(
        text.rlike(padded_pattern),
        F.regexp_extract(text, padded_pattern, 1).cast(data_type),
    )


def integer(text: Column) -> Column:
    """Parse an optional sign and 1 to 18 digits as a bigint, allowing surrounding whitespace."""
    return _cast_matching(text, _INTEGER, "bigint")


def number(text: Column) -> Column:
    """Parse a finite double such as `-7`, `.5` or `1.25E2`, allowing surrounding whitespace."""
    value = _cast_matching(text, _NUMBER, "double")
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def real_date(text: Column, layout: str) -> Column:
    """Parse a valid calendar date that exactly matches the format in `layout`.

    The format consists of `yyyy` (or `yy` for 2000-2099), `MM`, `dd` and separators.
    """
    pattern = re.sub(
        "[yMd]", "[0-9]", re.escape(layout).replace("yyyy", "(?!0000)yyyy")
    )
    year, month, day = (
        text.substr(layout.index(part) + 1, layout.count(part)) for part in "yMd"
    )
    iso_text = F.concat_ws("-", F.lpad(year, 4, "20"), month, day)
    return F.when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))
