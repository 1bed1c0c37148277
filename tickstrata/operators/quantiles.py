"""Exact percentiles that, unlike Spark's ``percentile``, never collect all of a group's values in one task.

A percentile is the smallest value with at least that percentage of the group's values at or below it. Both
functions return the keys, ``value_count``, and a column for each named percentile. Null values are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from tickstrata.operators.keyed import null_safe_join
from tickstrata.operators.ordered import WindowAggregate, with_running_aggregates
from tickstrata.sources.scratch import materialize

# Each bucket is about 2% wider than the previous one, so roughly 4,400 buckets cover all 64-bit integers.
_BUCKETS_PER_LOG_UNIT = 50


def discrete_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles of low-cardinality values, such as prices.

    Equal values are pre-aggregated into counts before the shuffle, then ranked.
    """
    counts = materialize(rows.filter(isnotnull(value)).groupBy(*keys, value).count())
    aggregates = {
        "_rank": WindowAggregate(F.sum, col("count")),
        "value_count": WindowAggregate(F.sum, col("count"), "all"),
    }
    return _select_percentiles(
        with_running_aggregates(counts, keys, [value], aggregates),
        keys,
        value,
        percents,
    )


def scattered_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles of high-cardinality integers, such as latencies in microseconds.

    The first scan builds a histogram with logarithmic buckets. The second ranks only the values in buckets that
    contain a requested percentile, so most rows are never shuffled.
    """
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = rows.filter(isnotnull(value)).select(
        *keys, bucket.alias("_bracket"), value
    )
    bucket_keys = [*keys, "_bracket"]

    group_window = Window.partitionBy(*keys)
    count_below = F.sum("count").over(group_window.orderBy("_bracket")) - col("count")
    histogram = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {"_below": count_below, "value_count": F.sum("count").over(group_window)}
        )
    )
    contains_percentile = exists(
        lit(list(percents.values())),
        lambda percent: _reaches_percentile(col("_below") + col("count"), percent)
        & ~_reaches_percentile(col("_below"), percent),
    )
    target_buckets = materialize(histogram.filter(contains_percentile).drop("count"))

    counts = materialize(
        null_safe_join(bucketed, target_buckets, bucket_keys)
        .groupBy(*target_buckets.columns, value)
        .count()
    )
    ranked = with_running_aggregates(
        counts, bucket_keys, [value], {"_within": WindowAggregate(F.sum, col("count"))}
    )
    return _select_percentiles(
        ranked.withColumn("_rank", col("_below") + col("_within")),
        keys,
        value,
        percents,
    )


def _reaches_percentile(rank: Column, percent: Column | int) -> Column:
    return 100 * rank >= percent * col("value_count")


def _select_percentiles(
    ranked: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    percentile_cols = [
        F.min(when(_reaches_percentile(col("_rank"), percent), col(value))).alias(name)
        for name, percent in percents.items()
    ]
    return ranked.groupBy(*keys, "value_count").agg(*percentile_cols)
