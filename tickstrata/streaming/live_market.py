"""Market metrics updated incrementally from a stream of deduplicated trades, without dropping late data.

With no watermark, a streaming aggregation would hold every window and burst in executor state forever. These
jobs instead pre-aggregate each micro-batch and merge it into the stored result, which is partitioned by day.
Only the stored rows that the batch can affect are shuffled.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import MINUTE, to_micros, utc_date
from tickstrata.market.prints import aggregate_by_period, filter_priced_trades
from tickstrata.operators.keyed import top_n_per_key
from tickstrata.schemas import DOUBLE, INSTANT, LONG, TEXT, struct
from tickstrata.sources.scratch import ScratchDirectory
from tickstrata.streaming.runner import MERGE_INTERVAL, Progress, start_exactly_once
from tickstrata.tables.commits import Layout
from tickstrata.tables.snapshot import DELETED
from tickstrata.tables.table import Table

SLIDING_VWAP = struct(
    symbol=TEXT,
    window_start=INSTANT,
    window_end=INSTANT,
    trade_count=LONG,
    total_qty=DOUBLE,
    vwap=DOUBLE,
)
BURSTS = struct(
    symbol=TEXT,
    first_ts=INSTANT,
    last_ts=INSTANT,
    trade_count=LONG,
    notional_volume=DOUBLE,
)
TICKER = struct(
    symbol=TEXT,
    last_trade_id=LONG,
    last_ts=INSTANT,
    last_price=DOUBLE,
    previous_price=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    trade_count=LONG,
)


def _union_with_new_flag(new_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Union new and existing rows using the columns of ``new_df``, adding an ``is_new`` flag."""
    flagged_df = new_df.withColumn("is_new", lit(True))
    return (
        flagged_df
        if existing_df is None
        else flagged_df.union(existing_df.select(*new_df.columns, lit(False)))
    )


def start_sliding_vwap(
    trades: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = MERGE_INTERVAL,
    minutes: int = 5,
) -> StreamingQuery:
    """Maintain each symbol's volume-weighted average price over windows of ``minutes`` that slide by one minute."""
    table = Table(
        trades.sparkSession,
        path,
        Layout(("day", "window_start", "symbol"), date_column="day"),
    )
    agg_exprs = {
        "trade_count": "count(*)",
        "total_qty": "sum(qty)",
        "notional": "sum(price * qty)",
    }
    sum_exprs = [F.sum(name).alias(name) for name in agg_exprs]

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        # Pre-aggregate by minute so that individual trades aren't replicated across overlapping windows.
        new_df = (
            aggregate_by_period(batch_df, "minute", MINUTE, **agg_exprs)
            .withColumn("window", window("minute", f"{minutes} minutes", "1 minute"))
            .selectExpr(
                "symbol",
                "window.start AS window_start",
                "window.end AS window_end",
                *agg_exprs,
            )
        )
        with ScratchDirectory(table.spark) as scratch:
            partial_aggs = new_df.withColumn("day", utc_date("window_start"))
            if table.exists():
                partial_aggs, days = scratch.store_measured(
                    partial_aggs, collect_set("day")
                )
                existing_df = (
                    table.snapshot()
                    .on_dates(days)
                    .join(partial_aggs, ["window_start", "symbol"], "semi")
                )
                partial_aggs = partial_aggs.union(
                    existing_df.select(*partial_aggs.columns)
                )
            window_totals = partial_aggs.groupBy(
                "day", "window_start", "window_end", "symbol"
            ).agg(*sum_exprs)
            table.upsert(
                window_totals.selectExpr("*", "notional / total_qty AS vwap"), progress
            )

    priced_trades = filter_priced_trades(trades).select(
        "symbol", "event_ts", "price", "qty"
    )
    return start_exactly_once(priced_trades, merge_batch, table, checkpoint, interval)


def start_bursts(
    trades: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = MERGE_INTERVAL,
    gap: timedelta = MINUTE,
) -> StreamingQuery:
    """Maintain each symbol's bursts: sessions of trades at most ``gap`` apart. A late trade can merge two bursts."""
    table = Table(
        trades.sparkSession,
        path,
        Layout(("first_ts", "symbol"), date_column="day", clock="last_ts"),
    )

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        # A symbol's trades within one period of length ``gap`` share a burst, so they can be pre-aggregated.
        new_df = aggregate_by_period(
            batch_df,
            "period",
            gap,
            first_ts="min(event_ts)",
            last_ts="max(event_ts)",
            trade_count="count(*)",
            notional_volume="sum(price * qty)",
        ).drop("period")
        with ScratchDirectory(table.spark) as scratch:
            existing_df = None
            if table.exists():
                new_df, min_micros = scratch.store_measured(
                    new_df, F.min(unix_micros("first_ts"))
                )
                recent_df = (
                    None
                    if min_micros is None
                    else table.snapshot().since(min_micros - to_micros(gap))
                )
                existing_df = (
                    None
                    if recent_df is None
                    else _filter_bursts_within_gap(recent_df, new_df, gap)
                )
            table.upsert(
                _compute_burst_changes(new_df, existing_df, gap).withColumn(
                    "day", utc_date("last_ts")
                ),
                progress,
            )

    priced_trades = filter_priced_trades(trades).select(
        "symbol", "event_ts", "price", "qty"
    )
    return start_exactly_once(priced_trades, merge_batch, table, checkpoint, interval)


def _filter_bursts_within_gap(
    existing_df: DataFrame, new_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the existing bursts within ``gap`` of the new trades' time range, computed per symbol and day."""
    bound_exprs = alias_columns(
        since=F.min("first_ts") - gap, until=F.max("last_ts") + gap
    )
    time_ranges = new_df.groupBy(
        col("symbol").alias("traded"), utc_date("first_ts")
    ).agg(*bound_exprs)
    return existing_df.join(
        time_ranges,
        expr("symbol = traded AND last_ts >= since AND first_ts <= until"),
        "semi",
    )


def _compute_burst_changes(
    new_df: DataFrame, existing_df: DataFrame | None, gap: timedelta
) -> DataFrame:
    """Return upserts for new or extended bursts, plus tombstones for the existing bursts merged into them."""
    segments = _with_burst_start(_union_with_new_flag(new_df, existing_df), gap)
    agg_exprs = alias_columns(
        last_ts="max(last_ts)",
        trade_count="sum(trade_count)",
        notional_volume="sum(notional_volume)",
        has_changed="bool_or(is_new)",
    )
    bursts = segments.groupBy("symbol", col("burst_start").alias("first_ts")).agg(
        *agg_exprs
    )
    changes = bursts.filter("has_changed").drop("has_changed")
    if existing_df is None:
        return changes
    superseded_bursts = segments.filter("NOT is_new AND first_ts > burst_start").select(
        *BURSTS.names
    )
    return changes.unionByName(
        superseded_bursts.withColumn(DELETED, lit(True)), allowMissingColumns=True
    )


def _with_burst_start(segments: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``burst_start`` to each segment. A symbol has at most two segments per period, regardless of volume."""
    window_spec = Window.partitionBy("symbol").orderBy("first_ts", "is_new")
    previous_end = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = unix_micros("first_ts") - unix_micros(previous_end) <= to_micros(
        gap
    )
    with_starts = segments.withColumn(
        "opens", when(is_within_gap, None).otherwise(col("first_ts"))
    )
    return with_starts.withColumn(
        "burst_start",
        F.max("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )


def start_ticker(
    trades: DataFrame, path: str, checkpoint: str, interval: str | None = MERGE_INTERVAL
) -> StreamingQuery:
    """Maintain each symbol's last and previous price by event time, along with its high, low and trade count."""
    table = Table(trades.sparkSession, path)

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        stats = batch_df.groupBy("symbol").agg(
            *alias_columns(high="max(price)", low="min(price)", trade_count="count(*)")
        )
        latest_trades = top_n_per_key(
            batch_df, ["symbol"], [desc("event_ts"), desc("trade_id")], 2
        )
        latest_trades = latest_trades.selectExpr(
            "symbol", "array(struct(event_ts, trade_id, price)) AS newest"
        )
        partial_aggs = stats.unionByName(latest_trades, allowMissingColumns=True)
        if table.exists():
            partial_aggs = partial_aggs.union(
                table.read().select(*partial_aggs.columns)
            )
        # A symbol has at most four rows here: its batch stats, its two latest trades, and its existing row.
        agg_exprs = alias_columns(
            high="max(high)",
            low="min(low)",
            trade_count="sum(trade_count)",
            newest="slice(sort_array(flatten(collect_list(newest)), false), 1, 2)",
        )
        output_columns = alias_columns(
            last_trade_id="newest[0].trade_id",
            last_ts="newest[0].event_ts",
            last_price="newest[0].price",
            previous_price="get(newest, 1).price",
        )
        table.replace(
            partial_aggs.groupBy("symbol").agg(*agg_exprs).select("*", *output_columns),
            progress,
        )

    priced_trades = filter_priced_trades(trades).select(
        "symbol", "event_ts", "trade_id", "price"
    )
    return start_exactly_once(priced_trades, merge_batch, table, checkpoint, interval)
