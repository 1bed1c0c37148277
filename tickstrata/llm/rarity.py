"""Order words by corpus frequency without joining or shuffling them. Uses only DataFrame operations.

Words are hashed into a fixed-size counter table, so a frequency can be overestimated but never underestimated. A token
is a long with the quantized count (its level) in the high bits and the word hash below, so tokens sort rarest first.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    flatten,
    floor,
    least,
    lit,
    log2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, LongType

from tickstrata.functions.naming import alias_columns
from tickstrata.llm.text import evaluate_once
from tickstrata.llm.workspace import setting
from tickstrata.sources.scratch import ScratchDirectory

_LEVELS, _LEVELS_PER_DOUBLING = 128, 3
_HASH_BITS = 56
# Each aggregate row holds a block of counters, which reduces memory use and the number of shuffled rows.
_BLOCK_BITS = 3
_BLOCK = 1 << _BLOCK_BITS
# Spark aggregates much faster when all keys fit in its first-level hash map. This capacity covers 2**21 counters.
_FAST_MAP = "spark.sql.codegen.aggregate.fastHashMap.capacityBit", 18
# Each unrolled run compiles to one Java method, and the JVM does not JIT-compile methods over 8,000 bytes.
_WRITTEN_OUT, _RUN = 144, 12


class WordFrequencySketch:
    """Sketch of a hashed ``words`` column with ``counters`` counters, sent to every task as one-byte levels."""

    def __init__(self, rows: DataFrame, counters: int, scratch: ScratchDirectory):
        if counters & (counters - 1) or not 0 < counters <= 1 << 24:
            raise ValueError(
                "the number of counters must be a power of two of at most 2**24"
            )
        self._mask = counters - 1
        num_blocks = math.ceil(counters / _BLOCK)
        ids = rows.select(explode_outer("words").alias("word")).selectExpr(
            f"word & {self._mask} AS id"
        )
        bucketed = ids.fillna(0).selectExpr(
            f"id >> {_BLOCK_BITS} AS block", f"1L << int(id & {_BLOCK - 1}) AS bit"
        )
        levels = array(
            *(
                _quantize_count(expr(f"sum(bit >> {offset} & 1)"))
                for offset in range(_BLOCK)
            )
        )
        counts = bucketed.groupBy("block").agg(levels.alias("levels"))
        # Add empty blocks after aggregating so that words are exploded and counted in the same loop.
        counts = (
            rows.sparkSession.range(num_blocks, numPartitions=1)
            .toDF("block")
            .join(counts, "block", "left")
        )
        zero_filled = coalesce(
            "levels", array_repeat(lit(0).cast("byte"), _BLOCK)
        ).alias("levels")
        table = flatten(
            sort_array(collect_list(struct("block", zero_filled)))["levels"]
        )
        with setting(rows.sparkSession, *_FAST_MAP):
            stored = scratch.store(counts.agg(table.alias("levels")))
        # Make levels non-nullable so that a lookup takes one memory read instead of two.
        self._levels = stored.selectExpr(
            "transform(levels, level -> coalesce(level, 0Y))"
        )

    def with_tokens(self, rows: DataFrame) -> DataFrame:
        """Replace the ``words`` column with ``tokens``, sorted rarest first.

        Spark generates code for plain expressions but interprets lambdas. The leading array positions are therefore
        unrolled, one run per projection, and a lambda handles the remaining words.
        """
        columns = rows.drop("words").columns
        levels = self._levels.scalar()
        # Without whole-stage codegen, the levels would be copied between projections.
        codegen_enabled = (
            rows.sparkSession.conf.get("spark.sql.codegen.wholeStage").lower() == "true"
        )
        unrolled = _WRITTEN_OUT if codegen_enabled else 0
        runs = []
        rows = rows.select(
            evaluate_once(
                struct(*columns).alias("row"), "words", levels.alias("levels")
            )
        )
        for start in range(0, unrolled, _RUN):
            tokens_sql = ", ".join(
                self._token(f"get(words, {index})")
                for index in range(start, start + _RUN)
            )
            run = expr(
                f"if(size(words) > {start}, array({tokens_sql}), array()) AS run{start}"
            )
            rows = rows.select(evaluate_once("row", "words", "levels", *runs, run))
            runs.append(f"run{start}")
        size = F.size("words")
        empty = array().cast(ArrayType(LongType(), containsNull=False))
        parts = alias_columns(
            head=F.slice(concat(empty, *runs), 1, size),
            rest=F.slice("words", unrolled + 1, size),
        )
        combined = concat(
            "head", expr(f"transform(rest, word -> {self._token('word')})")
        )
        tokens = sort_array(
            when(F.size("rest") > 0, combined).otherwise(col("head"))
        ).alias("tokens")
        # Lambdas cannot reference a subquery, so expose it as a column, which the optimizer then inlines.
        return (
            rows.select(evaluate_once("row", *parts))
            .withColumn("levels", levels)
            .select("row.*", tokens)
        )

    def _token(self, word_sql: str) -> str:
        level_sql = f"shiftleft(bigint(get(levels, int({word_sql} & {self._mask}))), {_HASH_BITS})"
        # Make tokens non-nullable so that Spark sorts them as primitive longs.
        return f"coalesce({level_sql} | shiftrightunsigned({word_sql}, {64 - _HASH_BITS}), 0L)"


def _quantize_count(count: Column) -> Column:
    return least(floor(log2(count + 1) * _LEVELS_PER_DOUBLING), lit(_LEVELS - 1)).cast(
        "byte"
    )


def may_occur_at_least(token: Column, min_count: int) -> Column:
    """Return false only if the token's word occurs fewer than ``min_count`` times. False positives are possible."""
    return token >= int(math.log2(min_count) * _LEVELS_PER_DOUBLING) << _HASH_BITS
