"""Exponential moving averages (EMAs), computed block by block in closed form."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    inline,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
)


def with_ema(
    series: DataFrame,
    key: str,
    time: str,
    value: str,
    block: Column,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add one EMA column per span, with smoothing factor ``2 / (span + 1)``, seeded with each key's first value.

    With decay d, the i-th EMA in a block is d**i times the block's initial EMA, plus a running sum over the
    block's own rows. Blocks are therefore processed independently, and the recurrence runs over only one summary
    per block. Each ``block`` must be small enough to keep d**-i finite, i.e. under about 300 * span rows.
    """
    if min(spans.values()) < 2:
        raise ValueError("a span must be at least 2")
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    step = col("_step")
    block_window = (
        Window.partitionBy("_block", key)
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_partial_ema(decay: float) -> Column:
        return (
            (1 - decay)
            * F.pow(decay, step)
            * F.sum(col(value) * F.pow(decay, -step)).over(block_window)
        )

    partial_emas = (
        series.withColumn("_block", block)
        .withColumn("_step", row_number().over(block_window))
        .withColumns(
            {name: compute_partial_ema(decay) for name, decay in decays.items()}
        )
    )
    ema_cols = [
        (col(name) + F.pow(decay, step) * col(f"_carried_{name}")).alias(name)
        for name, decay in decays.items()
    ]
    return partial_emas.join(
        _compute_block_initial_emas(partial_emas, key, value, decays), [key, "_block"]
    ).select(*series.columns, *ema_cols)


def _compute_block_initial_emas(
    partial_emas: DataFrame, key: str, value: str, decays: Mapping[str, float]
) -> DataFrame:
    """Compute each block's initial EMAs by running the recurrence once over each key's block summaries."""
    last_partial_cols = [max_by(name, "_step").alias(name) for name in decays]
    summary_cols = [
        min_by(value, "_step").alias("_first"),
        F.max("_step").alias("_steps"),
        *last_partial_cols,
    ]
    block_summaries = partial_emas.groupBy(key, "_block").agg(*summary_cols)
    sorted_blocks = sort_array(
        collect_list(struct("_block", "_first", "_steps", *decays))
    )

    def accumulate_initial_emas(name: str) -> Column:
        def append_next_ema(acc: Column, block: Column) -> Column:
            return array_append(
                acc,
                element_at(acc, -1) * F.pow(decays[name], block["_steps"])
                + block[name],
            )

        seed = array(col("_blocks")[0]["_first"]).cast("array<double>")
        return aggregate("_blocks", seed, append_next_ema).alias(f"_carried_{name}")

    initial_emas = arrays_zip(
        col("_blocks._block"), *map(accumulate_initial_emas, decays)
    )
    return (
        block_summaries.groupBy(key)
        .agg(sorted_blocks.alias("_blocks"))
        .select(key, inline(initial_emas))
    )
