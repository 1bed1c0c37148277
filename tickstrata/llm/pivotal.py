"""Dependent rounding by the pivotal method (Deville and Tillé, 1998), as a tree reduction using only DataFrames.

Each step takes two undecided items and moves as much of their combined mass as fits into one of them, chosen at random
so that expectations are preserved. One item ends up full or empty, which decides it. Each tree node reduces its items
sequentially and passes the remaining undecided item to its parent, so a task handles only a node's items at a time,
regardless of group size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickstrata.sources.scratch import ScratchDirectory


def pivotal_sample(
    items: DataFrame, max_group_size: int, scratch: ScratchDirectory, fan_in: int = 128
) -> DataFrame:
    """Return the ``item`` of every selected (rounded-up) row. The result is readable only while ``scratch`` exists.

    Input rows have a unique long ``item``, a ``group``, a random long ``draw`` (the only source of randomness), a
    ``weight`` and a ``mass`` with 0 < mass < weight. An item is selected with probability mass / weight. In each group,
    the selected weights sum to the group's total mass, up to the rounding of one final item.
    """
    depth, selected = 1, []
    while fan_in**depth < max_group_size:
        depth += 1
    for level in reversed(range(depth)):
        # Process items by descending weight so the final undecided item is more likely to have a low weight.
        ordered = sort_array(
            collect_list(struct("weight", "draw", "item", "mass")), asc=False
        ).alias("players")
        nodes = items.groupBy("group", pmod("draw", lit(fan_in**level))).agg(ordered)
        reduced = scratch.store(
            nodes.select("group", _reduce_group(col("players"), level).alias("outcome"))
        )
        selected.append(reduced.select(explode("outcome.winners").alias("item")))
        items = reduced.select("group", "outcome.undecided.*")
    final_selected = items.filter(
        _deterministic_uniform(col("draw")) * col("weight") < col("mass")
    ).select("item")
    return reduce(DataFrame.union, selected, final_selected)


def _reduce_group(items: Column, level: int) -> Column:
    initial = struct(
        items[0].alias("undecided"), array().cast("array<long>").alias("winners")
    )
    return aggregate(
        F.slice(items, 2, size(items)),
        initial,
        lambda state, item: _pivotal_step(state, item, level),
    )


def _pivotal_step(state: Column, incoming: Column, level: int) -> Column:
    current = state["undecided"]
    total = current["mass"] + incoming["mass"]

    def build_state(undecided: Column, mass: Column, selected: Column) -> Column:
        return struct(
            undecided.withField("mass", mass).alias("undecided"),
            selected.alias("winners"),
        )

    def transfer_mass(target: Column, source: Column) -> Column:
        saturated = build_state(
            source,
            total - target["weight"],
            concat(state["winners"], array(target["item"])),
        )
        return when(total >= target["weight"], saturated).otherwise(
            build_state(target, total, state["winners"])
        )

    upper = least(current["weight"], total)
    lower = greatest(total - incoming["weight"], lit(0.0))
    fill_current = (
        _deterministic_uniform(incoming["draw"], lit(level)) * (upper - lower)
        < current["mass"] - lower
    )
    return when(fill_current, transfer_mass(current, incoming)).otherwise(
        transfer_mass(incoming, current)
    )


def _deterministic_uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value in [0, 1), so that task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
