"""Test the ordered operators against brute force on skewed data, where a third of rows share one key and timestamp."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import at, create_df
from tickstrata.operators.ordered import (
    WindowAggregate,
    with_neighbours,
    with_previous,
    with_range_aggregates,
    with_running_aggregates,
)
from tickstrata.operators.slicing import SLICE, Slices

pytestmark = pytest.mark.usefixtures("small_slices")

SCHEMA = "key string, time timestamp, id long, value long"
ORDER = ["time", "id"]


def skewed_rows(num_rows: int = 900) -> list[dict]:
    rng = Random(3)
    rows = []
    for row_id in rng.sample(range(-num_rows, num_rows), num_rows):
        is_hot = rng.random() < 1 / 3
        key = (
            "hot"
            if is_hot
            else rng.choice(["hot", None, None, "", f"rare {row_id % 9}"])
        )
        time = at(50 if is_hot else rng.randrange(-100, 100))
        rows.append(
            {
                "key": key,
                "time": time,
                "id": row_id,
                "value": rng.choice([None, *range(-3, 9)]),
            }
        )
    return rows


ROWS = skewed_rows()


def sorted_rows_by_key() -> list[list[dict]]:
    sorted_rows = sorted(ROWS, key=lambda row: (row["time"], row["id"]))
    return [
        [row for row in sorted_rows if row["key"] == key]
        for key in {row["key"] for row in ROWS}
    ]


def total(agg_func, rows: list[dict]) -> int | None:
    values = [row["value"] for row in rows if row["value"] is not None]
    return agg_func(values) if values else None


def test_hot_keys_are_split_even_within_one_timestamp(spark):
    slice_sizes = collect_tuples(
        Slices(create_df(spark, ROWS, SCHEMA), ["key"], ORDER)
        .rows.groupBy("key", SLICE)
        .count()
    )

    assert (
        max(size for key, _, size in slice_sizes if key in ("hot", None))
        < len(ROWS) / 8
    )
    assert sum(key == "rare 1" for key, _, _ in slice_sizes) == 1


def test_evenly_distributed_keys_are_not_split(spark):
    assert (
        Slices(
            spark.range(5000).selectExpr("id % 100 AS key", "id"), ["key"], ["id"]
        ).cuts
        == []
    )


def test_running_aggregates_over_all_window_frames(spark):
    value_col = col("value")
    aggregates = {
        "so_far": WindowAggregate(F.sum, value_col),
        "before": WindowAggregate(F.max, value_col, "before"),
        "after": WindowAggregate(F.sum, value_col, "after"),
        "least_after": WindowAggregate(F.min, value_col, "after"),
        "whole": WindowAggregate(F.sum, value_col, "all"),
    }
    expected = [
        (
            row["id"],
            total(sum, rows[: i + 1]),
            total(max, rows[:i]),
            total(sum, rows[i + 1 :]),
            total(min, rows[i + 1 :]),
            total(sum, rows),
        )
        for rows in sorted_rows_by_key()
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        collect_tuples(
            with_running_aggregates(
                create_df(spark, ROWS, SCHEMA), ["key"], ORDER, aggregates
            ),
            "id",
            *aggregates,
        ),
        expected,
    )


def test_strings_without_partition_keys_are_ordered_by_code_point(spark):
    names = [
        f"{prefix}{i}"
        for prefix in ("", "a", "B", '"', "\\", "￮", "\U0001f600")
        for i in range(60)
    ]
    df = create_df(spark, [{"name": name} for name in names], "name string")

    numbered_df = with_running_aggregates(
        df, [], ["name"], {"position": WindowAggregate(F.sum, lit(1))}
    )
    assert sorted(collect_tuples(numbered_df, "position", "name")) == list(
        enumerate(sorted(names), start=1)
    )


def test_with_previous_returns_previous_row_per_key(spark):
    expected = [
        (row["id"], rows[i - 1]["id"] if i else None)
        for rows in sorted_rows_by_key()
        for i, row in enumerate(rows)
    ]
    result_df = with_previous(create_df(spark, ROWS, SCHEMA), ["key"], ORDER, ["id"])
    assert_same_rows(collect_tuples(result_df, "id", "previous_id"), expected)


@pytest.mark.parametrize("reach", [2, 25])
def test_with_neighbours_spans_multiple_slices(spark, reach):
    def get_id_at(rows: list[dict], index: int) -> int | None:
        return rows[index]["id"] if 0 <= index < len(rows) else None

    expected = [
        (
            row["id"],
            get_id_at(rows, i - reach),
            get_id_at(rows, i - 1),
            get_id_at(rows, i + 1),
            get_id_at(rows, i + reach),
        )
        for rows in sorted_rows_by_key()
        for i, row in enumerate(rows)
    ]
    result_df = with_neighbours(
        create_df(spark, ROWS, SCHEMA), ["key"], ORDER, "id", reach
    )
    assert_same_rows(
        collect_tuples(
            result_df, "id", f"before_{reach}", "before_1", "after_1", f"after_{reach}"
        ),
        expected,
    )


@pytest.mark.parametrize(("before", "after"), [(10, 0), (0, 7), (30, 30)])
def test_range_aggregate_bounds_are_inclusive(spark, before, after):
    before, after = timedelta(seconds=before), timedelta(seconds=after)

    def get_window_rows(row: dict, rows: list[dict]) -> list[dict]:
        return [
            other
            for other in rows
            if other["id"] % 3 and -before <= other["time"] - row["time"] <= after
        ]

    expected = [
        (
            row["id"],
            total(sum, get_window_rows(row, rows)),
            total(min, get_window_rows(row, rows)),
        )
        for rows in sorted_rows_by_key()
        for row in rows
        if row["id"] % 2
    ]
    aggregates = {
        "sum": WindowAggregate(F.sum, col("value")),
        "least": WindowAggregate(F.min, col("value")),
    }
    row_filters = {"asks": expr("id % 2 != 0"), "counts": expr("id % 3 != 0")}
    df = create_df(spark, ROWS, SCHEMA)
    result_df = with_range_aggregates(
        df, ["key"], "time", "id", aggregates, before=before, after=after, **row_filters
    )
    assert_same_rows(collect_tuples(result_df, "id", *aggregates), expected)


def test_range_sum_keeps_precision_after_large_value_leaves_window(spark):
    rows = [
        {"id": 1, "time": at(0), "qty": 1e18},
        {"id": 2, "time": at(11), "qty": 1e-8},
    ]
    rows = create_df(spark, rows, "id long, time timestamp, qty double")

    result_df = with_range_aggregates(
        rows,
        [],
        "time",
        "id",
        {"sum": WindowAggregate(F.sum, col("qty"))},
        before=timedelta(seconds=10),
    )
    assert dict(collect_tuples(result_df, "id", "sum")) == {1: 1e18, 2: 1e-8}
