"""Peer group analysis: compare users within a role, or cluster them by behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from trailwatch.functions import vectors
from trailwatch.operators.joins import lookup_join
from trailwatch.operators.profiles import with_profile
from trailwatch.sources.scratch import materialize

MAIN_SCHEMAS = ("core", "payments", "risk", "hr", "vault")

MAX_ITERATIONS = 20
MIN_IMPROVEMENT = 0.01


def compare_with_peers(flagged_events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare each profiled user's event counts with those of other users in the same role.

    Ranks are computed from a per-role histogram to avoid sorting a whole role in a single task.
    """
    metrics = {
        "events": count("*"),
        "sensitive": count_if("is_sensitive_object"),
        "after_hours": count_if("is_after_hours"),
    }
    counts = flagged_events.groupBy(lower("user_name").alias("user_key")).agg(
        *(agg_expr.alias(name) for name, agg_expr in metrics.items())
    )
    user_metrics = materialize(
        profiles.join(counts, "user_key", "left")
        .fillna(0, list(metrics))
        .unpivot(["user_key", "role_name"], list(metrics), "metric", "user_value")
    )

    keys = ["role_name", "metric", "user_value"]
    role_window = Window.partitionBy("role_name", "metric")
    user_count = col("count")
    value = col("user_value")
    peer_count = F.sum(user_count).over(role_window) - 1
    peers_below = F.sum(user_count).over(role_window.orderBy(value)) - user_count
    peer_stats = (
        user_metrics.groupBy(*keys)
        .count()
        .select(
            *keys,
            peer_count.alias("peers"),
            try_divide(
                F.sum(user_count * value).over(role_window) - value, peer_count
            ).alias("peer_mean"),
            try_divide(peers_below, peer_count).alias("share_below"),
        )
    )
    return lookup_join(user_metrics, peer_stats, keys, "inner").select(
        col("user_key").alias("user_name"),
        "metric",
        "role_name",
        "user_value",
        "peers",
        "peer_mean",
        "share_below",
    )


def cluster_peer_groups(
    events: DataFrame,
    profiles: DataFrame,
    schemas: Sequence[str] = MAIN_SCHEMAS,
    groups: int = 8,
    min_events: int = 20,
    max_passes: int = MAX_ITERATIONS,
    min_gain: float = MIN_IMPROVEMENT,
) -> DataFrame:
    """Cluster active users with k-means on the distribution of their events across schemas.

    ``distance`` is the Euclidean distance from a user to the cluster centroid. Iteration stops
    after ``max_passes``, or when the relative decrease in the sum of squared distances falls below
    ``min_gain``.
    """
    schema = lower("schema_name")
    schema_conditions = {f"share_{name}": schema == name for name in schemas}
    schema_conditions["share_other"] = ~schema.isin(*schemas)
    shares = array(
        *(count_if(condition) / count("*") for condition in schema_conditions.values())
    )
    user_features = materialize(
        events.filter((col("user_name") != "") & (schema != ""))
        .groupBy(lower("user_name").alias("user_name"))
        .agg(count("*").alias("events"), shares.alias("shares"))
        .filter(col("events") >= min_events)
    )
    clustered_users = _k_means(
        user_features, len(schema_conditions), groups, max_passes, min_gain
    )
    return with_profile(clustered_users, profiles).select(
        "user_name",
        "role_name",
        "events",
        *(col("shares")[i].alias(name) for i, name in enumerate(schema_conditions)),
        "peer_group",
        "distance",
    )


def _k_means(
    user_features: DataFrame,
    dimensions: int,
    groups: int,
    max_passes: int,
    min_gain: float,
) -> DataFrame:
    """Run Lloyd's algorithm with one aggregation per iteration, collecting only cluster summaries.

    Centroids are initialised to the unit vectors, which groups users by their largest share and
    needs no random seed. The cost never increases, so the result is at least as compact as that
    initial assignment.
    """
    if groups < dimensions:
        raise ValueError(f"at least {dimensions} groups are needed, one for each share")
    centroids = [[float(i == j) for j in range(dimensions)] for i in range(dimensions)]
    cost = float("inf")
    for _ in range(max_passes):
        assignments = _assign_clusters(user_features, centroids)
        clusters = _summarise_clusters(assignments, dimensions)
        previous_cost = cost
        cost = sum(cluster.cost for cluster in clusters)
        if cost == 0 or cost > previous_cost * (1 - min_gain):
            break
        centroids = [cluster.mean for cluster in clusters]
        clusters_by_cost = sorted(
            clusters, key=lambda cluster: cluster.cost, reverse=True
        )
        centroids += [
            cluster.outlier for cluster in clusters_by_cost[: groups - len(centroids)]
        ]

    final_centroids = [[0.0] * dimensions] * groups
    for cluster in clusters:
        final_centroids[cluster.peer_group] = cluster.mean
    assigned_centroid = lit(final_centroids)[col("peer_group")]
    return assignments.withColumn(
        "distance", sqrt(_squared_distance(assigned_centroid))
    )


def _assign_clusters(
    user_features: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    candidates = transform(
        lit(centroids),
        lambda centroid, i: struct(
            _squared_distance(centroid).alias("cost"), i.alias("peer_group")
        ),
    )
    return user_features.select("*", inline(array(array_min(candidates))))


def _summarise_clusters(assignments: DataFrame, dimensions: int) -> list[Row]:
    clusters = assignments.groupBy("peer_group").agg(
        array(*(avg(col("shares")[i]) for i in range(dimensions))).alias("mean"),
        F.sum("cost").alias("cost"),
        F.max(struct("cost", "shares"))["shares"].alias("outlier"),
    )
    return sorted(clusters.collect())


def _squared_distance(centroid: Column) -> Column:
    return vectors.total(zip_with("shares", centroid, lambda a, b: (a - b) * (a - b)))
