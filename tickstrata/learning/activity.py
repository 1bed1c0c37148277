"""Cluster symbols by their hour-of-day trading activity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, expr, lit, pmod, sqrt, zip_with

from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import HOUR, period_index
from tickstrata.market.prints import placed
from tickstrata.session import cached, create_small_dataframe
from tickstrata.sources.scratch import materialize_measured

_PROFILES_PER_TASK = 50_000
_MAX_FIT_ATTEMPTS = 50


def activity_profiles(trades: DataFrame, min_trades: int = 20) -> DataFrame:
    """Return the share of trades per UTC hour of day for each symbol with at least ``min_trades`` trades."""
    hourly_counts_df = (
        placed(trades)
        .groupBy("symbol", pmod(period_index("event_ts", HOUR), 24).alias("hour"))
        .count()
    )
    profile_expr = (
        "transform(sequence(0L, 23L), h -> nvl(by_hour[h], 0) / trade_count) AS profile"
    )
    return (
        hourly_counts_df.groupBy("symbol")
        .agg(
            *alias_columns(
                trade_count="sum(count)",
                by_hour="map_from_entries(collect_list((hour, count)))",
            )
        )
        .filter(col("trade_count") >= min_trades)
        .selectExpr("symbol", "trade_count", profile_expr)
    )


def activity_clusters(
    trades: DataFrame, clusters: int = 4, min_trades: int = 20
) -> DataFrame:
    """Run k-means to convergence on the activity profiles. Clusters are numbered in order of their minimum symbol."""
    profiles, symbol_count = materialize_measured(
        activity_profiles(trades, min_trades), count("*")
    )
    k = profiles.select("profile").distinct().limit(clusters).count()
    clustered_df = (
        _assign_clusters(profiles, symbol_count, k)
        if k > 1
        else profiles.selectExpr("*", "0 AS cluster", "profile AS centre")
    )
    squared_diffs = zip_with("profile", "centre", lambda x, y: F.pow(x - y, 2))
    return clustered_df.select(
        "symbol",
        "trade_count",
        expr("int(array_position(profile, array_max(profile))) - 1").alias("peak_hour"),
        "cluster",
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _assign_clusters(profiles: DataFrame, symbol_count: int, k: int) -> DataFrame:
    """Add each profile's cluster ID (``cluster``) and centroid (``centre``)."""
    # Seeded sampling depends on partitioning and row order, so make both deterministic.
    features_df = profiles.repartition(
        symbol_count // _PROFILES_PER_TASK + 2, "symbol"
    ).sortWithinPartitions("symbol")
    features_df = features_df.withColumn("features", array_to_vector(col("profile")))
    with cached(features_df):
        model = _fit_kmeans(features_df, k)
        predictions_df = model.transform(features_df)
        min_symbol_rows = (
            predictions_df.groupBy("prediction")
            .agg(F.min("symbol").alias("symbol"))
            .collect()
        )
    centroids = model.clusterCenters()
    cluster_rows = [
        (row.prediction, cluster_id, centroids[row.prediction].tolist())
        for cluster_id, row in enumerate(
            sorted(min_symbol_rows, key=lambda row: row.symbol)
        )
    ]
    schema = "prediction int, cluster int, centre array<double>"
    return predictions_df.join(
        create_small_dataframe(profiles.sparkSession, cluster_rows, schema),
        "prediction",
    )


def _fit_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means with successive seeds and return the first model with no empty clusters."""
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(k=k, seed=seed, tol=1e-9, maxIter=1000).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(f"found no {k} non-empty clusters in {_MAX_FIT_ATTEMPTS} starts")
