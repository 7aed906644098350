"""Graph algorithms over accounts: grant chains, and groups that share client IP addresses.

Both iterate to a fixed point. Every iteration is materialized to shared storage, which truncates
the lineage and limits recomputation after an executor loss to one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    translate,
    when,
)

from trailwatch.operators.grouping import count_and_list_distinct
from trailwatch.operators.joins import lookup_join
from trailwatch.policy import DEFAULT_POLICY, Policy
from trailwatch.sources.scratch import materialize

# Captures the token after the first TO of a GRANT, or the first ADD MEMBER of an ALTER ROLE.
_GRANTEE_PATTERN = (
    r"(?is)\A\s*+(?:grant(?=\s).*?\sto|alter\s++role(?=\s).*?\sadd\s++member)\s++(\S++)"
)


def extract_grants(events: DataFrame) -> DataFrame:
    """Return successful grants as ``(giver, taker, granted_at)`` edges, with lower-cased names."""
    grantee = translate(
        lower(regexp_extract("statement", _GRANTEE_PATTERN, 1)), "[];", ""
    )
    return (
        events.filter("succeeded")
        .select(
            lower("user_name").alias("giver"),
            grantee.alias("taker"),
            col("event_time").alias("granted_at"),
        )
        .filter((col("taker") != "") & (col("giver") != ""))
        .distinct()
    )


def trace_grant_chains(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Find the users granted access by a break-glass account, directly or transitively.

    Grant times must strictly increase along a chain. ``reached_at`` is the earliest time at which
    a chain reaches the user, and ``hops`` is the length of the shortest chain. Each iteration
    expands only the frontier: users who are newly reached or whose ``reached_at`` decreased.
    """
    source_accounts = [name.lower() for name in policy.break_glass_accounts]
    edges = materialize(
        extract_grants(events).filter(~col("taker").isin(source_accounts))
    )
    active_edges = edges.filter(col("giver").isin(source_accounts))
    reached = None
    for hops in count(1):
        candidates = active_edges.select(
            col("taker").alias("user_name"),
            col("granted_at").alias("reached_at"),
            lit(hops).alias("hops"),
            lit(None).cast("timestamp").alias("known_at"),
        )
        if reached is not None:
            candidates = candidates.unionByName(
                reached.withColumn("known_at", col("reached_at"))
            )
        min_aggs = (
            F.min(name).alias(name) for name in ("reached_at", "hops", "known_at")
        )
        reached = materialize(candidates.groupBy("user_name").agg(*min_aggs))
        frontier = reached.filter(
            ~col("reached_at").eqNullSafe(col("known_at"))
        ).select(col("user_name").alias("giver"), "reached_at")
        if frontier.isEmpty():
            break
        is_later_grant = col("granted_at") > col("reached_at")
        active_edges = lookup_join(edges, frontier, ["giver"], "inner").filter(
            is_later_grant
        )
    return reached.drop("known_at")


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of ``(node, parent)`` edges with ``node > parent``.

    Returns every node except its component's minimum node, with that minimum as its ``parent``.

    The edge to a node's minimum parent is its tree edge. Each iteration halves the depth of the
    trees and moves the other edges towards the roots, where they merge trees (Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The edge count never
    grows, and the number of iterations is logarithmic in the component size.
    """
    edges = materialize(edges.distinct())
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        grandparents = min_parents.select(
            col("node").alias("parent"), col("least").alias("grandparent")
        )
        src = when(col("parent") == col("least"), col("node")).otherwise(col("least"))
        dst = coalesce("grandparent", "parent")
        has_changed = (src != col("node")) | (dst != col("parent"))
        edges = materialize(
            lookup_join(
                lookup_join(edges, min_parents, ["node"]), grandparents, ["parent"]
            )
            .filter(src != dst)
            .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
            .agg(bool_or(has_changed).alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def group_accounts_by_shared_address(
    events: DataFrame, max_users_per_ip: int = 10
) -> DataFrame:
    """Group lower-cased accounts that are connected, transitively, by shared client IPs.

    An IP with more than ``max_users_per_ip`` users is treated as a gateway and ignored.
    """
    ip_users = events.filter(
        col("succeeded") & (col("user_name") != "") & (col("client_ip") != "")
    ).select("client_ip", lower("user_name").alias("user"))
    edges = (
        count_and_list_distinct(
            ip_users,
            ["client_ip"],
            "user",
            count_as="n",
            list_as="users",
            limit=max_users_per_ip,
        )
        .filter(col("n") <= max_users_per_ip)
        .select(explode("users").alias("node"), array_min("users").alias("parent"))
        .filter(col("node") != col("parent"))
    )
    members = connected_components(edges).toDF("user_name", "group_name")
    groups = members.groupBy("group_name").agg((F.count("*") + 1).alias("group_size"))
    return (
        lookup_join(members, groups, ["group_name"], "inner")
        .unionByName(groups.withColumn("user_name", col("group_name")))
        .select("user_name", "group_name", "group_size")
    )
