"""Joins, top-N selection and deduplication by key. Null is treated as a regular key value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, equal_null, row_number


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping one copy of the join keys.

    A null-safe join never reuses the partitioning of an upstream aggregation, which would prevent adaptive
    query execution from splitting a skewed key on the left side.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        equal_null(key, right_key) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the top n rows per key, with a 1-based row number in ``position_col``.

    Spark also applies the limit before the shuffle, so a skewed key shuffles at most n rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position_col, position).filter(col(position_col) <= n)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by the ``precedence`` columns in descending order, nulls last."""
    return top_n_per_key(
        df, keys, [desc_nulls_last(name) for name in precedence], 1, "_place"
    ).drop("_place")


def top_n_with_position(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the global top n rows with a 1-based ``position``. Only those rows enter the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )
