"""Gap detection for sequence numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_subtract

from tickstrata.operators.ordered import with_previous


def find_missing_ranges(
    df: DataFrame, key: str, sequence_col: str, time: str
) -> DataFrame:
    """Find gaps in each key's distinct sequence numbers, with the timestamps before and after each gap."""
    current = col(sequence_col)
    previous = col(f"previous_{sequence_col}")
    return (
        with_previous(
            df.select(key, sequence_col, time),
            [key],
            [sequence_col],
            [sequence_col, time],
        )
        .filter(current > previous + 1)
        .select(
            key,
            (previous + 1).alias("first_missing"),
            (current - 1).alias("last_missing"),
            try_subtract(current - 1, previous).alias("missing_count"),
            col(f"previous_{time}").alias(f"{time}_before"),
            col(time).alias(f"{time}_after"),
        )
    )
