"""Running aggregates, lag/lead values and time-range aggregates over ordered groups of any size.

A window function processes each group in a single task, which fails when one symbol, day or even timestamp
holds a third of the rows. These operators split skewed groups into ``Slices``, evaluate the window per slice
and apply exact corrections across slice boundaries, so results never depend on the split points. Without
skewed groups, they reduce to plain window functions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    posexplode_outer,
    unix_micros,
    when,
)

from tickstrata.functions.time import to_micros
from tickstrata.operators.keyed import null_safe_join
from tickstrata.operators.slicing import SLICE, Slices

WindowFrame = Literal["so_far", "before", "after", "all"]


@dataclass(frozen=True)
class WindowAggregate:
    """An ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the window frame given by ``span``."""

    function: Callable[[Column], Column]
    value: Column
    span: WindowFrame = "so_far"

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, where null represents an empty set of rows."""
        if self.function is F.sum:
            return coalesce(left + right, left, right)
        return {F.min: least, F.max: greatest}[self.function](left, right)


def _build_window(
    partition_cols: Sequence[str], order_by: Sequence[str], frame: WindowFrame
) -> WindowSpec:
    # Spark recomputes an unbounded-following frame for every row, so aggregate following rows in reverse order.
    direction = desc if frame == "after" else asc
    frame_end = {
        "so_far": Window.currentRow,
        "before": -1,
        "after": -1,
        "all": Window.unboundedFollowing,
    }[frame]
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Add running aggregates within each group of ``keys``."""
    slices = Slices(rows, keys, order_by)
    partition_cols = [*keys, SLICE]
    result = slices.rows.withColumns(
        {
            name: agg.function(agg.value).over(
                _build_window(partition_cols, order_by, agg.span)
            )
            for name, agg in aggregates.items()
        }
    )
    if slices.cuts:
        # Safe to broadcast: at most two rows per split point, with about SLICES_PER_PARTITION split points
        # per shuffle partition.
        cross_slice_aggs = broadcast(_aggregate_other_slices(slices, keys, aggregates))
        result = null_safe_join(result, cross_slice_aggs, partition_cols, "left")
        for name, agg in aggregates.items():
            within_slice = col(name)
            cross_slice = col(f"_other_{name}")
            merged = (
                coalesce(cross_slice, within_slice)
                if agg.span == "all"
                else agg.combine(within_slice, cross_slice)
            )
            result = result.withColumn(name, merged)
    return result.select(*rows.columns, *aggregates)


def _aggregate_other_slices(
    slices: Slices, keys: Sequence[str], aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """For each slice of a skewed group, aggregate over the preceding, following or all slices of that group."""
    per_slice = slices.rows.filter(slices.in_hot_group).groupBy(*keys, SLICE)
    per_slice = per_slice.agg(
        *(agg.function(agg.value).alias(name) for name, agg in aggregates.items())
    )
    cross_slice_cols = []
    for name, agg in aggregates.items():
        window = _build_window(
            keys, [SLICE], "before" if agg.span == "so_far" else agg.span
        )
        cross_slice_cols.append(
            agg.function(col(name)).over(window).alias(f"_other_{name}")
        )
    return per_slice.select(*keys, SLICE, *cross_slice_cols)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row within each group of ``keys``.

    The last row of each slice is temporarily copied into the next slice so ``lag`` works across the boundary.
    """
    slices = Slices(rows, keys, order_by)
    slice_id = col(SLICE)
    target_slices = when(slices.ends_slice, array(slice_id, slice_id + 1)).otherwise(
        array(slice_id)
    )
    window = Window.partitionBy(*keys, "_host").orderBy(*order_by)
    return (
        slices.rows.select(
            *rows.columns, posexplode_outer(target_slices).alias("_guest", "_host")
        )
        .withColumns({f"previous_{name}": lag(name).over(window) for name in columns})
        .filter("_guest = 0")
        .drop("_guest", "_host")
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    max_offset: int,
) -> DataFrame:
    """Add lags (``before_<n>``) and leads (``after_<n>``) of ``value`` for n from 1 to ``max_offset``.

    Rows within ``max_offset`` of a slice boundary are recomputed from the first and last ``2 * max_offset``
    rows of each slice.
    """
    slices = Slices(rows, keys, order_by)
    slice_window, group_window = (
        Window.partitionBy(*partition_cols).orderBy(*order_by)
        for partition_cols in ([*keys, SLICE], keys)
    )
    offsets = range(1, max_offset + 1)

    def build_neighbour_cols(window: WindowSpec) -> dict[str, Column]:
        lag_cols = {f"before_{n}": lag(value, n).over(window) for n in offsets}
        return lag_cols | {f"after_{n}": lead(value, n).over(window) for n in offsets}

    def is_near_boundary(offset: int) -> Column:
        preceding = lag(SLICE, offset).over(slice_window)
        following = lead(SLICE, offset).over(slice_window)
        return (preceding.isNull() | following.isNull()) & slices.in_hot_group

    if not slices.cuts:
        return rows.withColumns(build_neighbour_cols(group_window))
    neighbour_cols = build_neighbour_cols(slice_window)
    sliced = slices.rows.withColumns(
        neighbour_cols
        | {
            "_incomplete": is_near_boundary(max_offset),
            "_needed": is_near_boundary(2 * max_offset),
        }
    )
    recomputed = (
        sliced.filter("_needed")
        .withColumns(build_neighbour_cols(group_window))
        .filter("_incomplete")
    )
    return (
        sliced.filter("NOT _incomplete")
        .union(recomputed)
        .select(*rows.columns, *neighbour_cols)
    )


def with_range_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    aggregates: Mapping[str, WindowAggregate],
    *,
    before: timedelta,
    after: timedelta = timedelta(0),
    asks: Column | bool = True,
    counts: Column | bool = True,
) -> DataFrame:
    """Add aggregates over the inclusive range ``[time - before, time + after]`` within each group of ``keys``.

    ``asks`` selects the rows to return, and ``counts`` selects the rows that contribute to the aggregates.

    Time is divided into blocks of the range's length, so every range is a suffix of one block plus a prefix
    of the next. Each row is exploded into up to three roles: a prefix row at its own timestamp, a suffix row
    one block later, and a query row at the end of its range. A query row's result merges two running
    aggregates: the prefix rows before it and the suffix rows after it. This keeps the cost per row constant
    regardless of range size, and avoids both a self-join and the precision loss of subtracting prefix sums.
    """
    range_micros = to_micros(before + after)
    if range_micros <= 0:
        raise ValueError("the range must have a positive length")
    # Roles break timestamp ties in this order, which makes both range bounds inclusive.
    prefix, query, suffix = roles = [0, 1, 2]
    role = col("_role")
    shifted_micros = unix_micros(time) + when(role == prefix, 0).when(
        role == query, to_micros(after)
    ).otherwise(range_micros)
    offset = pmod(shifted_micros, range_micros)
    exploded = (
        rows.withColumn("_role", explode(lit(roles)))
        .filter(when(role == query, asks).otherwise(counts))
        .withColumns(
            {"_block": shifted_micros - offset, "_place": offset * len(roles) + role}
        )
    )
    partial_aggs = {}
    for name, agg in aggregates.items():
        partial_aggs[f"_head_{name}"] = WindowAggregate(
            agg.function, when(role == prefix, agg.value), "before"
        )
        partial_aggs[f"_tail_{name}"] = WindowAggregate(
            agg.function, when(role == suffix, agg.value), "after"
        )
    merged_cols = [
        agg.combine(col(f"_head_{n}"), col(f"_tail_{n}")).alias(n)
        for n, agg in aggregates.items()
    ]
    aggregated = with_running_aggregates(
        exploded, ["_block", *keys], ["_place", row_id], partial_aggs
    )
    return aggregated.filter(role == query).select(*rows.columns, *merged_cols)
