"""Reports for inspecting the stored Gold tables."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from tickstrata.functions.naming import alias_columns
from tickstrata.layers.gold import (
    GOLD_TABLES,
    METRICS,
    REVENUE,
    TOP,
    Gold,
    top_trades_order,
)
from tickstrata.operators.keyed import null_safe_join, top_n_with_position
from tickstrata.operators.ordered import WindowAggregate, with_running_aggregates


def summarize_coverage(name: str, df: DataFrame) -> DataFrame:
    """Return one row with the row count, trade count and total notional of a trade or aggregate table."""
    if "trade_count" not in df.columns:
        df = df.select(alias_columns(trade_count="1L", notional_volume="price * qty"))
    return df.select(
        alias_columns(
            table_name=lit(name),
            row_count="count(*)",
            trade_count="nvl(sum(trade_count), 0)",
            notional="sum(notional_volume)",
        )
    )


def table_summary(gold: Gold) -> DataFrame:
    """Return the ``summarize_coverage`` row for each non-empty Gold table."""
    return reduce(
        DataFrame.union,
        (summarize_coverage(name, gold.read(name)) for name in GOLD_TABLES),
    ).filter("row_count > 0")


def get_file_order(gold: Gold) -> DataFrame:
    """Return each per-minute row with its ``day`` and its ``position`` within that partition's files.

    The table must be freshly written or compacted.
    """
    snapshot = gold.tables[REVENUE].snapshot()
    if snapshot.commit.changes:
        raise ValueError(
            "the table has pending upserts, which have no place in the order until it is compacted"
        )
    file_name, row_index = (
        ("_metadata.file_name", "_metadata.row_index")
        if snapshot.commit.base
        else ("''", "0L")
    )
    df = snapshot.rows().select("*", *alias_columns(file=file_name, row=row_index))
    row_offset = F.sum("count").over(Window.partitionBy("day").orderBy("file")) - col(
        "count"
    )
    file_offsets = df.groupBy("day", "file").count().withColumn("before", row_offset)
    output_cols = ("minute", "symbol", "notional_volume", "trade_count", "total_qty")
    return null_safe_join(df, file_offsets, ["day", "file"]).selectExpr(
        "day", "before + row + 1 AS position", *output_cols
    )


def build_highlights(gold: Gold, n: int = 10) -> DataFrame:
    """Union the three sections from ``build_highlight_sections`` into one DataFrame."""
    return reduce(DataFrame.union, build_highlight_sections(gold, n))


def build_highlight_sections(gold: Gold, n: int = 10) -> list[DataFrame]:
    """Return the n latest per-minute rows, every symbol's totals, and the n largest trades, each numbered from 1."""
    latest_minutes = top_n_with_position(
        gold.read(REVENUE), [desc_nulls_last("minute"), asc_nulls_last("symbol")], n
    )
    metrics = gold.read(METRICS).select(
        "*", *alias_columns(is_unnamed="int(symbol IS NULL)", name="nvl(symbol, '')")
    )
    metrics = with_running_aggregates(
        metrics,
        [],
        ["is_unnamed", "name"],
        {"position": WindowAggregate(F.sum, lit(1))},
    )
    top_trades = top_n_with_position(gold.read(TOP), top_trades_order(), n)
    return [
        _build_section(REVENUE, latest_minutes, ts="minute"),
        _build_section(METRICS, metrics),
        _build_section(
            TOP,
            top_trades,
            ts="event_ts",
            trade_id="trade_id",
            trade_count="1L",
            notional="notional",
        ),
    ]


def _build_section(name: str, df: DataFrame, **overrides: str) -> DataFrame:
    default_cols = {
        "section": lit(name),
        "position": "int(position)",
        "symbol": "symbol",
        "ts": "timestamp(NULL)",
        "trade_id": "bigint(NULL)",
        "trade_count": "trade_count",
        "notional": "notional_volume",
    }
    return df.select(alias_columns(**default_cols | overrides))
