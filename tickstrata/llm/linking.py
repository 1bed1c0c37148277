"""Verification stage of a similarity join: turns candidate groups into similar pairs or connected components.

Each group is verified in tiles of bounded size. When computing components, a tile emits only the edges needed to
connect its similar sets. The first pass connects most of a large group using a few tiles per set. The second compares
sets still outside the group's largest component with all others. No edge that would change a component is missed, and
the cost of a near-duplicate cluster is linear in its size rather than quadratic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickstrata.functions.naming import alias_columns
from tickstrata.llm.jaccard import JaccardThreshold
from tickstrata.operators.components import connected_components
from tickstrata.operators.keyed import null_safe_join
from tickstrata.sources.scratch import ScratchDirectory

# A set's weight is one unit per _UNIT_SHINGLES shingles, capped so that a block can hold several sets of any size.
_UNIT_SHINGLES, _MAX_UNITS = 1024, 64
_MATRIX_CELLS = 1 << 22


def connected_classes(
    members: DataFrame,
    shingles: DataFrame,
    threshold: JaccardThreshold,
    block_units: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return ``set_id, label`` for each set that is similar to another. The label is a set id from its component.

    ``members`` has columns ``group, set_id, size``, and ``shingles`` has one row for each of those sets.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, threshold)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _group_shingles_by_tile(tiles, shingles).applyInArrow(
            verify_tile, "a long, b long"
        )

    members, max_blocks = scratch.store_measured(
        _with_blocks(members, block_units), F.max("blocks")
    )
    # Assign each set to two blocks so that components can connect across blocks.
    assigned_blocks = array_distinct(
        array(_assign_block("blocks", seed=0), _assign_block("blocks", seed=1))
    )
    edges = scratch.store(
        find_edges(members.withColumn("tile", explode(assigned_blocks)))
    )
    components = connected_components(edges).toDF("set_id", "label")
    if (max_blocks or 0) <= 1:
        return components

    new_edges = find_edges(
        _build_outsider_tiles(
            _with_labels(members.filter("blocks > 1"), components), block_units, scratch
        )
    )
    for endpoint in "ab":
        new_edges = _with_labels(
            new_edges.withColumnRenamed(endpoint, "set_id"), components
        )
        new_edges = new_edges.drop("set_id").withColumnRenamed("label", endpoint)
    cross_edges, cross_edge_count = scratch.store_measured(
        new_edges.filter("a != b").select("a", "b").distinct(), count("*")
    )
    return (
        connected_components(cross_edges.union(components)).toDF("set_id", "label")
        if cross_edge_count
        else components
    )


def find_all_links(
    members: DataFrame,
    shingles: DataFrame,
    threshold: JaccardThreshold,
    block_units: int,
) -> DataFrame:
    """Return ``a, b, similarity`` for every pair of similar sets, using one tile per pair of blocks in a group."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids, sizes, overlaps = _compare_tile_sets(tile)
        a, b = np.nonzero(np.triu(threshold.is_met(overlaps, sizes[:, None], sizes), 1))
        intersection = overlaps[a, b]
        return pa.table(
            {
                "a": ids[a],
                "b": ids[b],
                "similarity": intersection / (sizes[a] + sizes[b] - intersection),
            }
        )

    block_pairs = _with_blocks(members, block_units).withColumns(
        {"own": _assign_block("blocks"), "other": _explode_block_ids("blocks")}
    )
    tiles = block_pairs.withColumn(
        "tile", least("own", "other") * col("blocks") + greatest("own", "other")
    )
    return (
        _group_shingles_by_tile(tiles, shingles)
        .applyInArrow(verify_tile, "a long, b long, similarity double")
        .distinct()
    )


def _with_blocks(members: DataFrame, block_units: int) -> DataFrame:
    """Add each set's weight in ``units`` and the number of ``blocks`` its group needs."""
    weighted = members.withColumn(
        "units", least(ceil(col("size") / _UNIT_SHINGLES), lit(_MAX_UNITS))
    )
    block_counts = weighted.groupBy("group").agg(
        ceil(F.sum("units") / block_units).alias("blocks")
    )
    return null_safe_join(weighted, block_counts, ["group"])


def _group_shingles_by_tile(tiles: DataFrame, shingles: DataFrame) -> GroupedData:
    return (
        tiles.select("group", "tile", "set_id")
        .join(shingles, "set_id")
        .groupBy("group", "tile")
    )


def _with_labels(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, "set_id", "left").withColumn(
        "label", coalesce("label", "set_id")
    )


def _build_outsider_tiles(
    members: DataFrame, block_units: int, scratch: ScratchDirectory
) -> DataFrame:
    """Build tiles pairing each block of sets outside a group's largest component with each block of the whole group."""
    component_weights = members.groupBy("group", "label").agg(
        F.sum("units").alias("units")
    )
    residual_blocks = ceil((F.sum("units") - F.max("units")) / block_units)
    largest_components = component_weights.groupBy("group").agg(
        *alias_columns(
            main="max(struct(units, label)).label", outside_blocks=residual_blocks
        )
    )
    unresolved = scratch.store(
        null_safe_join(
            members, largest_components.filter("outside_blocks > 0"), ["group"]
        )
    )
    residual_sets = unresolved.filter("label != main")
    residual_sets = residual_sets.withColumns(
        {"row": _assign_block("outside_blocks"), "column": _explode_block_ids("blocks")}
    )
    all_sets = unresolved.withColumns(
        {"row": _explode_block_ids("outside_blocks"), "column": _assign_block("blocks")}
    )
    return residual_sets.union(all_sets).withColumn(
        "tile", col("row") * col("blocks") + col("column")
    )


def _assign_block(block_count_column: str, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "group", "set_id"), col(block_count_column))


def _explode_block_ids(block_count_column: str) -> Column:
    return explode(sequence(lit(0), col(block_count_column) - 1))


def _spanning_links(tile: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Return edges linking each set to the smallest set id in its connected component within the tile."""
    ids, sizes, overlaps = _compare_tile_sets(tile)
    is_similar = threshold.is_met(overlaps, sizes[:, None], sizes)
    labels = np.arange(len(ids))
    while (
        (min_labels := np.where(is_similar, labels, len(ids)).min(axis=1)) < labels
    ).any():
        labels = min_labels[min_labels]
    is_non_root = ids[labels] != ids
    return pa.table({"a": ids[labels][is_non_root], "b": ids[is_non_root]})


def _compare_tile_sets(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's distinct set ids in ascending order, their sizes and their pairwise overlap matrix."""
    ids, row_indices = np.unique(tile["set_id"].to_numpy(), return_index=True)
    sets = [
        np.frombuffer(tile["shingles"][row].as_buffer(), np.uint64)
        for row in row_indices
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    return ids, sizes, _overlap_matrix(sets, sizes)


def _overlap_matrix(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix of shared shingles by its transpose."""
    _, shingle_indices, shingle_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts > 1
    row = np.arange(len(sets)).repeat(sizes)[is_shared[shingle_indices]]
    column = is_shared.cumsum()[shingle_indices[is_shared[shingle_indices]]] - 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    column_count = is_shared.sum()
    chunk_width = _MATRIX_CELLS // len(sets)
    for start in range(0, column_count, chunk_width):
        in_chunk = (column >= start) & (column < start + chunk_width)
        incidence = np.zeros(
            (len(sets), min(chunk_width, column_count - start)), np.float32
        )
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps
