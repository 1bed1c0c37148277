"""Order-preserving salting that splits skewed groups into contiguous slices of roughly equal size.

Time buckets are not a sufficient salt, since one minute or even one timestamp can hold a third of the rows.
Split points are therefore sampled from the data.
"""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, from_json, get, lit, struct, when, xxhash64
from pyspark.sql.types import ArrayType

from tickstrata.functions.time import to_ordinal

SLICE = "_slice"

# Slices per average-sized shuffle partition. A group that would fill more slices than this is treated as skewed.
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 2_000
SAMPLES_PER_SLICE = 16


class Slices:
    """Assign each row a ``_slice`` ID that is non-decreasing in its group's sort order.

    Keys may be of any type and may be null. The ``order_by`` columns must be non-null numbers, timestamps or
    strings that together uniquely identify a row within its group. The input is counted and sampled once, so it
    should be cheap to rescan. As in Spark's range partitioning, the sample size scales with the number of shuffle
    partitions rather than the row count.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._group = xxhash64(*keys) if keys else lit(0)
        position = struct(
            self._group.alias("_group"),
            *(to_ordinal(rows, name).alias(name) for name in order_by),
        )
        self._position_type = rows.select(position).schema[0].dataType.toNullable()
        self._placed = rows.withColumn("_position", position.cast(self._position_type))
        self.cuts = self._draw_cuts()
        self.rows = self._number()

    @property
    def ends_slice(self) -> Column:
        """Whether a row is the last in its slice and another slice follows in the same group."""
        return col("_position").eqNullSafe(self._cut_at_slice(self.cuts))

    @property
    def in_hot_group(self) -> Column:
        """Whether a row belongs to a skewed group that was split into slices."""
        return self._group.isin(
            sorted({split_point["_group"] for split_point in self.cuts})
        )

    def _draw_cuts(self) -> list[Row]:
        """Sample the split points (the positions of rows that end a slice) and return them in ascending order."""
        row_count = self._placed.count()
        num_partitions = int(
            self._placed.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_slice = max(
            row_count // (num_partitions * SLICES_PER_PARTITION), MIN_SLICE_ROWS
        )
        if row_count <= rows_per_slice * SLICES_PER_PARTITION:
            return []
        sample = (
            self._placed.sample(SAMPLES_PER_SLICE / rows_per_slice, seed=0)
            .select("_position.*")
            .collect()
        )
        split_points = []
        for _, group in groupby(
            sorted(set(sample)), key=lambda position: position["_group"]
        ):
            positions = list(group)
            if len(positions) > SAMPLES_PER_SLICE * SLICES_PER_PARTITION:
                split_points += positions[
                    SAMPLES_PER_SLICE - 1 : -1 : SAMPLES_PER_SLICE
                ]
        return split_points

    def _number(self) -> DataFrame:
        """Assign slice IDs by binary search over the split points, using one projection per bit of the ID."""
        df = self._placed.withColumn(SLICE, lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            is_after_midpoint = col("_position") > self._cut_at_slice(midpoints)
            df = df.withColumn(
                SLICE, 2 * col(SLICE) + when(is_after_midpoint, 1).otherwise(0)
            )
        return df

    def _cut_at_slice(self, split_points: Sequence[Row]) -> Column:
        """Look up the split point at index ``_slice``. The optimizer constant-folds the array."""
        split_points_json = json.dumps(
            [split_point.asDict() for split_point in split_points]
        )
        return get(
            from_json(lit(split_points_json), ArrayType(self._position_type)),
            col(SLICE),
        )
