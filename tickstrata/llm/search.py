"""Exact top-k vector search with a KD-tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so a task holds one shard and one block
regardless of row count or duplicates. Each block first searches a single shard. Each query's kth score then serves as
its threshold on all other shards, pruning the tree from the root and keeping worse results out of the shuffle.

Bounding boxes prune well on low-dimensional or clustered vectors. On uniformly distributed high-dimensional vectors
the search is still exact but, like any exact method, scores nearly every pair.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tickstrata.llm.kdtree import METRICS, NO_ID, KDTree, TopK
from tickstrata.llm.workspace import workspace
from tickstrata.operators.keyed import top_n_per_key
from tickstrata.sources.scratch import ScratchDirectory, materialize

# Ratio of shard size to query block size.
_BLOCKS_PER_SHARD = 4


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    shard_values: int = 1 << 20,
) -> DataFrame:
    """Return up to k highest-scoring matches per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``metric`` is ``inner_product`` or
    ``euclidean``, which scores by negative squared distance. Scores are doubles, and are exact for integers below
    2**53. Each shard holds about ``shard_values`` vector components.

    Ties are broken by the smaller vec_id, and a query never matches its own id. Rows with a null id, a null vector or
    a null or non-finite component are dropped. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded. An empty input returns no rows.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive and the metric one of {sorted(METRICS)}")
    with workspace(vectors.sparkSession) as scratch:
        points, num_points, point_width = _prepare_vectors(vectors, scratch)
        probes, num_queries, query_width = _prepare_vectors(queries, scratch)
        width = max(point_width, query_width)
        num_shards = max(1, math.ceil(num_points * width / shard_values))
        num_blocks = max(
            1, math.ceil(num_queries * max(width, k) * _BLOCKS_PER_SHARD / shard_values)
        )
        points = points.withColumn("shard", _hash_bucket(num_shards)).withColumn(
            "block", _explode_buckets(num_blocks)
        )
        probes = probes.withColumn("block", _hash_bucket(num_blocks))
        is_first = col("shard") == col("block") % num_shards

        def search(bounded: DataFrame, tile_filter: Column) -> DataFrame:
            tiled = (
                bounded.withColumn("shard", _explode_buckets(num_shards))
                .filter(tile_filter)
                .groupBy("shard", "block")
            )
            cogrouped = (
                points.filter(tile_filter).groupBy("shard", "block").cogroup(tiled)
            )
            search_tile = partial(_search_tile, k, metric, width)
            return cogrouped.applyInArrow(
                search_tile, "query_id long, vec_id long, score double"
            )

        unbounded = probes.withColumns(
            {"bar_score": lit(-math.inf), "bar_id": lit(NO_ID)}
        )
        first_pass = scratch.store(_rank_matches(search(unbounded, is_first), k))
        thresholds = first_pass.filter(col("rank") == k).select(
            "query_id", "score", "vec_id"
        )
        second_pass = search(
            probes.join(
                thresholds.toDF("vec_id", "bar_score", "bar_id"), "vec_id", "left"
            ),
            ~is_first,
        )
        return materialize(
            _rank_matches(first_pass.drop("rank").unionByName(second_pass), k)
        )


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above every number."""
    return coalesce(F.abs(number) < math.inf, lit(False))


def _prepare_vectors(
    df: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, int, int]:
    """Return the valid, deduplicated rows, their count and the maximum vector length (at least 1)."""
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    valid = typed.filter(col("vec_id").isNotNull() & forall("embedding", is_finite))
    shape = struct(F.count("*"), greatest(F.max(size("embedding")), lit(1)))
    stored, (count, width) = scratch.store_measured(
        valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding")), shape
    )
    return stored, count, width


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_tile(
    k: int, metric: str, width: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    threshold_scores = block["bar_score"].fill_null(-math.inf)
    threshold_ids = block["bar_id"].fill_null(NO_ID)
    matches = TopK(threshold_scores.to_numpy(), threshold_ids.to_numpy(), k)
    if len(shard) and len(block):
        tree = KDTree(shard["vec_id"].to_numpy(), _to_matrix(shard["embedding"], width))
        tree.search(query_ids, _to_matrix(block["embedding"], width), matches, metric)
    hits = matches.above_bar()
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": matches.ids[hits],
            "score": matches.scores[hits],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
