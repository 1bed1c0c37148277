"""An index table mapping id blocks to the dates they occur on, used for partition pruning in key lookups.

Trade ids are sequential within a symbol, so each date has only a few blocks of adjacent ids. Scattered ids make
the index larger, but it stays correct.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nvl, shiftright

_BLOCK_BITS = 16


def key_dates(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Return the distinct ``block, day`` pairs of a DataFrame with an integer key."""
    return df.select(_block(key), col(date_column).alias("day")).distinct()


def find_dates_for_keys(
    keys_df: DataFrame, key: str, index_paths: Sequence[str]
) -> set[date | None]:
    """Return the dates that may contain a key from ``keys_df``, according to the stored ``key_dates`` index."""
    index_df = keys_df.sparkSession.read.schema("block long, day date").parquet(
        *index_paths
    )
    matched_df = index_df.join(keys_df.select(_block(key)).distinct(), "block", "semi")
    return {day for (day,) in matched_df.select("day").distinct().collect()}


def _block(key: str) -> Column:
    return nvl(shiftright(key, _BLOCK_BITS), lit(0)).alias("block")
