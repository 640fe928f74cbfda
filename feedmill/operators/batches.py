"""Split a backlog into batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consecutive_batches(
    df: DataFrame, sequence_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into up to `num_batches` ascending, equal-width ranges of an integer column.

    Each batch is a range filter, which lets Parquet skip the row groups of the other batches.
    """
    if num_batches < 1:
        raise ValueError(f"the number of batches must be positive, not {num_batches}")
    min_value, max_value = df.agg(F.min(sequence_col), F.max(sequence_col)).first()
    if min_value is None:
        return []
    width = (max_value - min_value) // num_batches + 1
    return [
        df.filter(F.col(sequence_col).between(start, min(start + width - 1, max_value)))
        for start in range(min_value, max_value + 1, width)
    ]
