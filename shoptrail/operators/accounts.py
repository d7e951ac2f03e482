"""Link accounts through shared session ids to identify households and fraud rings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.operators.distances import find_nearest_sources
from shoptrail.operators.graph import EDGES_PER_TASK, connected_components
from shoptrail.operators.relational import lookup_join
from shoptrail.schemas import SESSION_KEY

# Prefixes prevent collisions between user ids and session ids used as nodes in the same graph.
_USER_PREFIX = "u:"
_SESSION_PREFIX = "s:"


def linked_accounts(
    events: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each user's linked-account group, identified by its minimum user id, and its size.

    Each user in a session is linked to the session's minimum user id, which needs one edge per
    user instead of one per pair.
    """
    edges = _shared_sessions(events).select(
        F.col("user_id").alias("node"), F.col("first_user").alias("neighbour")
    )
    groups = connected_components(edges, edges_per_task).toDF("user_id", "group_id")
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        _distinct_users(events)
        .join(lookup_join(groups, group_sizes, ["group_id"]), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def flag_proximity(events: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return flagged users and all users linked to them, with the nearest flagged user and hop count.

    Sessions with more than two users become nodes to avoid enumerating user pairs. One hop between
    users therefore has length 2, whether or not it passes through a session node.
    """
    flagged_users = (
        anomalies.filter(all_not_null("user_id")).select("user_id").distinct()
    )
    user_node = F.concat(F.lit(_USER_PREFIX), "user_id").alias("node")
    is_pair = F.col("users") == 2
    first_user_node = F.concat(F.lit(_USER_PREFIX), "first_user")
    session_node = F.concat(F.lit(_SESSION_PREFIX), "session_id")
    edges = _shared_sessions(events).select(
        user_node,
        F.when(is_pair, first_user_node).otherwise(session_node).alias("neighbour"),
        F.when(is_pair, 2).otherwise(1).alias("length"),
    )
    linked_users = (
        find_nearest_sources(edges, flagged_users.select(user_node))
        .filter(F.col("node").startswith(_USER_PREFIX) & (F.col("distance") > 0))
        .select(
            _extract_user_id("node").alias("user_id"),
            (F.col("distance") / 2).cast("int").alias("hops"),
            _extract_user_id("source").alias("nearest_flagged_user"),
        )
    )
    flagged_with_events = _distinct_users(events).join(flagged_users, "user_id")
    return linked_users.unionByName(
        flagged_with_events.withColumns(
            {"hops": F.lit(0), "nearest_flagged_user": F.col("user_id")}
        )
    )


def _distinct_users(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("user_id")).select("user_id").distinct()


def _extract_user_id(node_col: str) -> Column:
    return F.substr(node_col, F.lit(len(_USER_PREFIX) + 1))


def _shared_sessions(events: DataFrame) -> DataFrame:
    """Return the users of each multi-user session, with its user count and minimum user id."""
    session_users = (
        events.filter(all_not_null(*SESSION_KEY)).select(*SESSION_KEY).distinct()
    )
    multi_user_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("first_user"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    return lookup_join(session_users, multi_user_sessions, ["session_id"], "inner")
