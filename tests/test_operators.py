"""Test the general-purpose operators against brute-force reference results."""

import math
import statistics
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import collect_list, expr, sort_array

from tests.compare import assert_same_rows, collect_tuples
from tickstrata.operators import correlation
from tickstrata.operators.components import connected_components
from tickstrata.operators.gaps import find_missing_ranges
from tickstrata.operators.keyed import greatest_per_key, null_safe_join
from tickstrata.operators.quantiles import discrete_percentiles, scattered_percentiles
from tickstrata.operators.smoothing import with_ema
from tickstrata.session import create_small_dataframe


def test_null_safe_join_matches_null_keys_but_not_empty_strings(spark):
    left_df = create_small_dataframe(
        spark, [(None, 1), ("", 2), ("a", 3)], "key string, n int"
    )
    right_df = create_small_dataframe(spark, [(None,)], "key string")

    assert collect_tuples(null_safe_join(left_df, right_df, ["key"])) == [(None, 1)]
    assert sorted(
        collect_tuples(null_safe_join(left_df, right_df, ["key"], "anti"))
    ) == [("", 2), ("a", 3)]


def test_greatest_per_key_keeps_whole_row_and_ranks_nulls_lowest(spark):
    rows = [(1, None, 9), (1, 2, None), (1, 1, 5), (None, 1, 1), (None, 1, 2)]
    df = create_small_dataframe(spark, rows, "k int, a int, b int")
    assert_same_rows(
        collect_tuples(greatest_per_key(df, ["k"], ["a", "b"])),
        [(1, 2, None), (None, 1, 2)],
    )


def test_find_missing_ranges_handles_max_long(spark):
    max_long = 2**63 - 1
    rows = [
        ("a", 1, 10),
        ("a", 2, 20),
        ("a", 5, None),
        ("a", max_long, 40),
        ("b", 3, 0),
    ]

    result_df = find_missing_ranges(
        create_small_dataframe(spark, rows, "key string, n long, t int"),
        "key",
        "n",
        "t",
    )
    assert sorted(collect_tuples(result_df)) == [
        ("a", 3, 4, 2, 20, None),
        ("a", 6, max_long - 1, max_long - 6, None, 40),
    ]


@pytest.mark.parametrize("percentiles", [discrete_percentiles, scattered_percentiles])
def test_percentiles_are_exact(spark, small_slices, percentiles):
    rng = Random(2)
    percents = {"p1": 1, "p50": 50, "p51": 51, "p100": 100}
    groups = {
        "wide": [
            rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 15)) for _ in range(400)
        ],
        "narrow": [10**9 + rng.randrange(5000) for _ in range(1200)],
        "equal": [0] * 50,
        "pair": [1, 2],
        None: [7],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [("only null", None)]

    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percents.values()
            ),
        )
        for key, values in groups.items()
    ]
    result_df = percentiles(
        create_small_dataframe(spark, rows, "key string, value long"),
        ["key"],
        "value",
        percents,
    )
    assert_same_rows(collect_tuples(result_df), expected)


def test_ema_matches_recurrence_across_blocks(spark):
    rng = Random(4)
    times = {
        "dense": range(2000),
        "sparse": sorted(rng.sample(range(50_000), 80)),
        "single": [9],
    }
    values = {
        key: [rng.choice([1, 1, 1, 1e6]) * rng.uniform(1, 2) for _ in ts]
        for key, ts in times.items()
    }
    rows = [
        (key, time, value)
        for key in times
        for time, value in zip(times[key], values[key], strict=True)
    ]

    def compute_ema(key: str, span: int) -> list[float]:
        return list(
            accumulate(
                values[key], lambda ema, value: ema + 2 / (span + 1) * (value - ema)
            )
        )

    expected = [
        (key, *row)
        for key in times
        for row in zip(
            times[key], compute_ema(key, 3), compute_ema(key, 26), strict=True
        )
    ]
    series_df = create_small_dataframe(
        spark, rows, "key string, time long, value double"
    )
    result_df = with_ema(
        series_df, "key", "time", "value", expr("time div 360"), {"fast": 3, "slow": 26}
    )
    assert_same_rows(collect_tuples(result_df, "key", "time", "fast", "slow"), expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = Random(6).sample(range(200), 200)
    spokes = range(1001, 1100)
    cycle = [2000, 2001, 2002]
    edges = [
        *pairwise(chain),
        *((1000, spoke) for spoke in spokes),
        *pairwise(cycle * 2),
        (3000, 3000),
    ]

    nodes_by_component = connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    ).groupBy("component")
    actual = sorted(
        row[1]
        for row in nodes_by_component.agg(sort_array(collect_list("node"))).collect()
    )
    assert actual == [sorted(chain), [1000, *spokes], cycle, [3000]]


@pytest.mark.parametrize("times_per_block", [2, 100])
def test_correlations_across_tiles_use_only_shared_timestamps(
    spark, monkeypatch, times_per_block
):
    monkeypatch.setattr(correlation, "TIMES_PER_BLOCK", times_per_block)
    monkeypatch.setattr(correlation, "SERIES_PER_BAND", 4)
    rng = Random(8)
    series = {
        f"s{n}": {t: rng.gauss(1e4, 1) for t in rng.sample(range(20), 14)}
        for n in range(12)
    }
    series |= {"constant": dict.fromkeys(range(20), 0.1), "": {0: 1.0, 1: 2.0}}
    series["constant but once"] = dict.fromkeys(range(20), 0.1) | {7: 0.3}

    expected = []
    for a, b in combinations(sorted(series), 2):
        x, y = (
            [series[name][t] for t in sorted(series[a].keys() & series[b].keys())]
            for name in (a, b)
        )
        if len(x) >= 10:
            expected.append(
                (
                    a,
                    b,
                    len(x),
                    (
                        None
                        if 1 in (len(set(x)), len(set(y)))
                        else statistics.correlation(x, y)
                    ),
                )
            )
    points = [
        (name, time, value)
        for name, values in series.items()
        for time, value in values.items()
    ]
    result_df = correlation.correlation_matrix(
        create_small_dataframe(spark, points, "k string, t int, v double"),
        "k",
        "t",
        "v",
        10,
    )
    assert_same_rows(collect_tuples(result_df), expected)
