"""Escape untrusted identifiers and values for use in column references and SQL."""

from collections.abc import Sequence


def quote_name(*parts: str) -> str:
    """Backtick-quote an identifier, or each part of a qualified one, to escape special characters."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_string_literal(value: str) -> str:
    """Quote a string as a SQL literal, escaped to prevent Spark's `${variable}` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def range_index_sql(expr: str, bounds: Sequence, offset: int = 0) -> str:
    """Build a standard SQL binary search that counts the ascending literal `bounds` <= `expr`."""
    if not bounds:
        return str(offset)
    mid = len(bounds) // 2
    left_sql = range_index_sql(expr, bounds[:mid], offset)
    right_sql = range_index_sql(expr, bounds[mid + 1 :], offset + mid + 1)
    return f"CASE WHEN {expr} < {bounds[mid]} THEN {left_sql} ELSE {right_sql} END"
