"""Tiled computation of the correlation matrix for many time series with missing observations."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
)

SERIES_PER_BAND = 128
TIMES_PER_BLOCK = 4096

# Statistics over the timestamps shared by series x and y: the count, the sums, and each series' value if constant.
_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_LEVELS = ("level_x", "level_y")

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def correlation_matrix(
    observations: DataFrame, key: str, time: str, value: str, min_overlap: int
) -> DataFrame:
    """Compute pairwise Pearson correlations over shared timestamps, requiring at least ``min_overlap`` per pair.

    Returns one row per pair ``a < b`` with the overlap count ``shared`` and ``correlation``, which is null if
    either series is constant over the overlap.

    A self-join on time would produce one row per pair and timestamp. Instead, series are hashed into bands and
    timestamps into blocks. Each task handles a tile of two bands and one block, regardless of input size, and
    computes pairwise partial sums by matrix multiplication. Spark then aggregates the partial sums.
    ``observations`` is scanned three times.
    """
    observations = observations.select(key, time, value).toDF("name", "time", "value")
    num_series, num_times = observations.select(
        approx_count_distinct("name"), approx_count_distinct("time")
    ).first()
    num_bands = max(math.ceil(num_series / SERIES_PER_BAND), 1)
    num_blocks = max(math.ceil(num_times / TIMES_PER_BLOCK), 1)
    # Centre each series on its median to avoid losing precision in the sums of products.
    medians = observations.groupBy("name").agg(
        percentile_approx("value", 0.5).alias("centre")
    )
    tile_stats = (
        observations.join(medians, "name")
        .withColumns(
            {
                "band": pmod(F.hash("name"), num_bands),
                "block": pmod(F.hash("time"), num_blocks),
            }
        )
        .withColumn("other_band", explode(sequence(lit(0), lit(num_bands - 1))))
        .withColumns(
            {"low": least("band", "other_band"), "high": greatest("band", "other_band")}
        )
        .groupBy("low", "high", "block")
        .applyInArrow(
            _compute_tile_stats,
            f"a string, b string, {', '.join(f'{name} double' for name in _SUMS + _LEVELS)}",
        )
    )
    is_constant = " OR ".join(
        f"count({level}) = count(*) AND min({level}) = max({level})"
        for level in _LEVELS
    )
    pair_stats = tile_stats.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in _SUMS), expr(is_constant).alias("flat")
    )
    pearson = "try_divide(n * xy - x * y, sqrt(greatest(n * xx - x * x, 0)) * sqrt(greatest(n * yy - y * y, 0)))"
    correlation = (
        f"if(flat, NULL, greatest(least(nvl({pearson}, 0), 1), -1)) AS correlation"
    )
    return pair_stats.where(col("n") >= min_overlap).selectExpr(
        "a", "b", "bigint(n) AS shared", correlation
    )


def _compute_tile_stats(corner: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compute _SUMS and _LEVELS for each series pair across two bands, or within one band for a diagonal tile."""
    names, series_idx = np.unique(rows["name"].to_numpy(), return_inverse=True)
    times, time_idx = np.unique(rows["time"].to_numpy(), return_inverse=True)
    band = np.zeros(len(names), int)
    band[series_idx] = rows["band"].to_numpy()

    def to_dense(values: np.ndarray | float) -> np.ndarray:
        matrix = np.zeros((len(names), len(times)))
        matrix[series_idx, time_idx] = values
        return matrix

    values = rows["value"].to_numpy()
    present = to_dense(1)
    centred = to_dense(values - rows["centre"].to_numpy())
    overlap = present @ present.T
    sums = centred @ present.T
    square_sums = centred**2 @ present.T

    # Use dense ranks to detect series that are constant over an overlap, since sums of small integers are exact.
    distinct, distinct_idx = np.unique(
        np.column_stack([series_idx, values]), axis=0, return_inverse=True
    )
    series_offsets = np.searchsorted(distinct[:, 0], np.arange(len(names)))
    ranks = to_dense(distinct_idx.ravel() - series_offsets[series_idx])
    rank_sums = ranks @ present.T
    levels = distinct[
        series_offsets[:, None] + (rank_sums // overlap.clip(1)).astype(int), 1
    ]
    levels[overlap * (ranks**2 @ present.T) != rank_sums**2] = np.nan

    a, b = np.nonzero(
        np.triu(overlap, 1) * ((band[:, None] != band) | (corner[0] == corner[1]))
    )
    pair_sums = (
        overlap[a, b],
        sums[a, b],
        sums[b, a],
        square_sums[a, b],
        square_sums[b, a],
        (centred @ centred.T)[a, b],
    )
    name_arrays = [pa.array(names[indices], pa.string()) for indices in (a, b)]
    stat_arrays = [
        pa.array(stat, from_pandas=True)
        for stat in (*pair_sums, levels[a, b], levels[b, a])
    ]
    return pa.table([*name_arrays, *stat_arrays], names=["a", "b", *_SUMS, *_LEVELS])
