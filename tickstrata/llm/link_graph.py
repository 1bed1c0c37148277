"""Trust and distrust propagation over the host link graph, using only DataFrame operations.

Trust is personalised PageRank from trusted seeds (Gyongyi et al., 2004). Distrust propagates from blocked seeds along
reversed edges, because a host is responsible for its outbound links but not its inbound links (Krishnan and Raj,
2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tickstrata.functions.naming import alias_columns
from tickstrata.llm.workspace import workspace
from tickstrata.operators.keyed import null_safe_join
from tickstrata.sources.scratch import materialize

# Iterations between checkpoints. They reuse a single shuffle of the edges.
_STEPS_PER_PASS = 4


def host_reputation(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Return ``host, trust, distrust`` for every host within ``steps`` hops of a seed.

    ``edges`` has columns ``source, target``, and ``seeds`` has ``host, is_trusted``. Each seed gets a restart score of
    ``1 - damping``, and each host splits ``damping`` times its score evenly among its neighbours. Scores are not
    normalized by seed count, so thresholds are independent of graph size. A high-degree host costs only a partial
    aggregation and a join.

    Edges and seeds are deduplicated. Self-loops, rows with nulls and other columns are ignored. Returns an empty
    DataFrame if there are no seeds.
    """
    if not 0 <= damping < 1 or steps < 0:
        raise ValueError(
            "damping must lie from 0 to below 1, and steps must not be negative"
        )
    node_keys = ["is_trusted", "host"]
    with workspace(edges.sparkSession) as scratch:
        distinct_edges = scratch.store(
            edges.select("source", "target").filter("source != target").distinct()
        )
        transitions = distinct_edges.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (is_trusted, host, next)"
        )
        edge_weights = transitions.groupBy(*node_keys).agg(
            (damping / count("*")).alias("share")
        )
        transitions = scratch.store(
            null_safe_join(transitions, edge_weights, node_keys)
        )
        restart_scores = scratch.store(
            seeds.select(*node_keys)
            .dropna()
            .distinct()
            .withColumn("score", lit(1 - damping))
        )
        scores = restart_scores
        for step in range(1, steps + 1):
            contributions = null_safe_join(transitions, scores, node_keys).selectExpr(
                "is_trusted", "next", "score * share"
            )
            scores = (
                restart_scores.union(contributions)
                .groupBy(*node_keys)
                .agg(F.sum("score").alias("score"))
            )
            if step % _STEPS_PER_PASS == 0 and step < steps:
                scores = scratch.store(scores)
        aggregates = alias_columns(
            trust="sum(if(is_trusted, score, 0))",
            distrust="sum(if(is_trusted, 0, score))",
        )
        return materialize(scores.groupBy("host").agg(*aggregates))
