"""Connected components of an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from tickstrata.sources.scratch import ScratchDirectory, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, identified by a representative node.

    Uses randomized graph contraction: each iteration maps every node to the node with the smallest hash among
    itself and its neighbours, then merges nodes with the same label. Reseeding the hash each iteration shrinks
    any graph, including long chains, by a constant factor, so the number of iterations is logarithmic. A
    high-degree node costs only an aggregation and a join.
    """
    current_edges = edges.select("a", "b").union(edges.select("b", "a"))
    mappings = []
    with ScratchDirectory(edges.sparkSession) as scratch:
        for seed in count():
            hashed_endpoints = [
                struct(
                    xxhash64(endpoint, lit(seed)).alias("hash"),
                    col(endpoint).alias("node"),
                )
                for endpoint in "ab"
            ]
            mapping = scratch.store(
                current_edges.groupBy("a")
                .agg(F.min(least(*hashed_endpoints))["node"])
                .toDF("node", "component")
            )
            mappings.append(mapping)
            relabelled = current_edges.join(mapping.toDF("a", "new_a"), "a").join(
                mapping.toDF("b", "new_b"), "b"
            )
            contracted = (
                relabelled.selectExpr("new_a AS a", "new_b AS b")
                .filter("a != b")
                .distinct()
            )
            current_edges, edge_count = scratch.store_measured(contracted, F.count("*"))
            if not edge_count:
                break

        labels = mappings.pop()
        for previous_mapping in reversed(mappings):
            joined = previous_mapping.join(
                labels.toDF("component", "final"), "component", "left"
            )
            labels = joined.select(
                "node", coalesce("final", "component").alias("component")
            )
        return materialize(labels)
