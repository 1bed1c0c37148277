"""Audits of trades loaded into Silver: duplicates, batch profiles, id gaps, and reconciliation with Bronze."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    count_distinct,
    explode,
    grouping,
    hll_sketch_agg,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import DAY, HOUR, floor_time
from tickstrata.layers.silver import TRADE_VALUE_COLUMNS, flatten, winners
from tickstrata.operators.gaps import find_missing_ranges
from tickstrata.operators.keyed import null_safe_join

# 2**14 registers give a standard error under 1 percent in at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def find_duplicate_ids(batches: DataFrame) -> DataFrame:
    """Find duplicate trade ids and classify each as an exact repeat, a correction, or a collision between symbols.

    Distinct aggregates expand every row, so a plain count first narrows the input to the duplicate ids.
    """
    duplicate_ids = (
        batches.groupBy("trade_id").count().filter("trade_id IS NOT NULL AND count > 1")
    )
    counts = alias_columns(
        row_count="count(*)",
        batch_count="count(DISTINCT batch_id)",
        variant_count=count_distinct(struct(*TRADE_VALUE_COLUMNS)),
        symbol_count="count(DISTINCT symbol)",
    )
    kind_expr = """CASE
        WHEN symbol_count > 1 THEN 'collision'
        WHEN variant_count > 1 THEN 'correction'
        ELSE 'repeat'
    END AS kind"""
    return (
        null_safe_join(batches, duplicate_ids, ["trade_id"], "semi")
        .groupBy("trade_id")
        .agg(*counts)
        .selectExpr("*", kind_expr)
    )


def build_revision_history(silver: DataFrame, batches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of corrected trades, with one row per revision and its valid batch range.

    Any values already in Silver form the first revision, with a null ``from_batch``. Unchanged values do not create
    a revision. ``until_batch`` is the batch that superseded the values, or null for the current revision. Each batch
    is deduplicated first, so the windows contain at most one row per trade and batch.
    """
    existing_df = silver.join(
        batches.select("trade_id").distinct(), "trade_id", "semi"
    ).select("trade_id", *TRADE_VALUE_COLUMNS)
    window = Window.partitionBy("trade_id").orderBy("batch_id")
    values = struct(*TRADE_VALUE_COLUMNS)
    revision_columns = alias_columns(
        revision=row_number().over(window),
        from_batch="batch_id",
        until_batch=lead("batch_id").over(window),
    )
    return (
        winners(batches, ["trade_id", "batch_id"])
        .unionByName(existing_df, allowMissingColumns=True)
        .withColumn("is_repeat", values.eqNullSafe(lag(values).over(window)))
        .filter("NOT is_repeat")
        .select("trade_id", *revision_columns, *TRADE_VALUE_COLUMNS)
        .filter("revision > 1 OR until_batch IS NOT NULL")
    )


def profile_columns(
    batches: DataFrame, columns: Sequence[str] = ("trade_id", *TRADE_VALUE_COLUMNS)
) -> DataFrame:
    """Compute the null count, exact distinct count and top value frequency per batch and column in one scan."""
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    # Columns outside a row's grouping set are null.
    has_value = array_max(array(*map(isnotnull, columns)))
    aggregates = alias_columns(
        row_count="sum(n)",
        null_count="sum(if(has_value, 0, n))",
        distinct_count="count_if(has_value)",
        top_count="max(if(has_value, n, 0))",
    )
    return (
        batches.groupingSets(
            [("batch_id", name) for name in columns], "batch_id", *columns
        )
        .agg(*alias_columns(column_name=column_name, n="count(*)"))
        .withColumn("has_value", has_value)
        .groupBy("batch_id", "column_name")
        .agg(*aggregates)
    )


def find_missing_trade_ids(silver: DataFrame) -> DataFrame:
    """Find gaps in each symbol's trade id sequence to locate trades lost while the feed was reconnecting."""
    return find_missing_ranges(
        silver.filter("symbol IS NOT NULL"), "symbol", "trade_id", "event_ts"
    )


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count, per symbol, the deduplicated Bronze trades that are missing from, match, or differ from Silver."""
    # Struct comparison treats null fields as equal.
    values = struct(*TRADE_VALUE_COLUMNS)
    counts = alias_columns(
        bronze_trades="count(*)",
        missing_trades="count_if(stored IS NULL)",
        equal_trades="count_if(stored = delivered)",
        differing_trades="count_if(stored != delivered)",
    )
    source_df = winners(flatten(bronze)).select(
        "trade_id", "symbol", values.alias("delivered")
    )
    target_df = silver.select("trade_id", values.alias("stored"))
    return source_df.join(target_df, "trade_id", "left").groupBy("symbol").agg(*counts)


def estimate_distinct_trades(bronze: DataFrame) -> DataFrame:
    """Count entries and estimate distinct trade ids per hour, per day and overall, to monitor the duplicate rate.

    One HyperLogLog sketch is built per hour of ``kafka_ts``. Daily and overall estimates use unions of those sketches.
    """
    hourly_sketches = (
        bronze.select(
            floor_time("kafka_ts", HOUR).alias("hour"),
            explode("data.trade_id").alias("trade_id"),
        )
        .filter("trade_id IS NOT NULL")
        .groupBy("hour")
        .agg(
            *alias_columns(
                entries="count(*)", sketch=hll_sketch_agg("trade_id", _HLL_LG_CONFIG_K)
            )
        )
        .withColumn("day", floor_time("hour", DAY))
    )
    levels_expr = (
        "stack(3, 'hour', hour, 'day', day, 'all', NULL) AS (level, period_start)"
    )
    estimate_expr = "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(entries))"
    return (
        hourly_sketches.selectExpr(levels_expr, "entries", "sketch")
        .groupBy("level", "period_start")
        .agg(*alias_columns(entry_count="sum(entries)", distinct_trades=estimate_expr))
    )
