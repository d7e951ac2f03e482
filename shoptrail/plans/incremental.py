"""Incremental model updates, applied load by load without a full rebuild.

Each job writes only the rows that a load adds or changes, and retrying a load is idempotent.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.operators.relational import join_on_keys, make_key_filter, union_all
from shoptrail.operators.sessions import (
    FUNNEL_FLAG_COLUMNS,
    combine_sessions,
    fct_sessions,
)
from shoptrail.operators.staging import stg_events
from shoptrail.operators.users import (
    ACTIVITY_SPAN_COLUMNS,
    MOST_VIEWED_COLUMNS,
    TOTAL_COLUMNS,
    combine_view_counts,
    user_delta_aggregates,
    user_activity_span,
    build_user_mart,
    view_counts,
    with_derived_columns,
)
from shoptrail.plans.models import MODELS
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources import scratch
from shoptrail.sources.stored import REPLACE, KeyedTable, Table, new_load_id
from shoptrail.sources.warehouse import IMPORT_LOAD, Warehouse

_STAGED_LOAD_ID_PATTERN = re.compile(r"raw-until-(?P<version>\d+)-")

# The user mart cannot be merged from its own columns: a session may span loads, and another product
# may become the most viewed. These tables hold the required state, each mapped to its builder.
_USER_INTERMEDIATE_MODELS = {
    "user_session_parts": fct_sessions,
    "user_view_parts": view_counts,
}


def update_models(warehouse: Warehouse) -> None:
    """Incrementally update the three models from the raw table's new loads.

    The result equals that of ``build_models``. The first run, and the first after a rebuild,
    processes the whole raw table. It is safe to rerun after an interruption.
    """
    staging_table = _stage_new_loads(warehouse)
    # The user tables are written last, so a load is complete once they have all committed it.
    loads_per_table = (
        warehouse.table(name).loads()
        for name in ("fct_users", *_USER_INTERMEDIATE_MODELS)
    )
    completed_load_ids = set.intersection(
        *({load.load_id for load in loads} for loads in loads_per_table)
    )
    for load in staging_table.current_loads():
        if load.load_id in completed_load_ids:
            continue
        events = staging_table.read_loads(load.load_id)
        if load.mode == REPLACE:
            init_sessions(warehouse, events, load.load_id)
            start_users(warehouse, events, load.load_id)
        else:
            merge_sessions(warehouse, events, load.load_id)
            merge_users(warehouse, events, load.load_id)
    for name in MODELS:
        warehouse.publish(name)


def init_sessions(
    warehouse: Warehouse, events: DataFrame, load_id: str = IMPORT_LOAD
) -> None:
    """Initialize the session mart from existing events as the base for later merges. Idempotent."""
    warehouse.table("fct_sessions").replace(fct_sessions(events), load_id)


def merge_sessions(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Merge new events into the stored session mart, regardless of how late they arrive."""
    mart = warehouse.keyed_table("fct_sessions")
    existing_sessions = mart.read_matching(events.select(*SESSION_KEY))
    mart.upsert(
        combine_sessions(existing_sessions.unionByName(fct_sessions(events))), load_id
    )


def start_users(
    warehouse: Warehouse, events: DataFrame, load_id: str = IMPORT_LOAD
) -> None:
    """Initialize the user mart and the intermediate tables that later merges need. Idempotent."""
    for name, build in _USER_INTERMEDIATE_MODELS.items():
        warehouse.table(name).replace(build(events), load_id)
    users = build_user_mart(*map(warehouse.read, _USER_INTERMEDIATE_MODELS))
    warehouse.table("fct_users").replace(users, load_id)


def merge_users(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Upsert the user mart rows of users who have new events.

    Each row is updated with the delta between the old and new state of the affected sessions and
    view counts. A user's other sessions are read only if the latest session start moved earlier.
    The mart must be empty, or have been last written by this job or by ``start_users``.
    """
    mart = warehouse.keyed_table("fct_users")
    intermediate_tables = sessions_table, views_table = [
        warehouse.keyed_table(name) for name in _USER_INTERMEDIATE_MODELS
    ]
    last_load_id = mart.last_load_id()
    if last_load_id not in (None, load_id) and not all(
        table.has_load(last_load_id) for table in intermediate_tables
    ):
        raise ValueError(
            f"The mergeable parts lack load {last_load_id} of fct_users. Retry it or run start_users."
        )
    with scratch.scope(warehouse.spark):
        incoming_sessions, incoming_views = (
            scratch.save(build(events)) for build in _USER_INTERMEDIATE_MODELS.values()
        )
        existing_sessions = scratch.save(
            sessions_table.read_matching(incoming_sessions.select(*SESSION_KEY))
        )
        merged_sessions = combine_sessions(
            existing_sessions.unionByName(incoming_sessions)
        )
        existing_views = scratch.save(
            views_table.read_matching(incoming_views.select(*views_table.spec.keys))
        )
        merged_views = combine_view_counts(existing_views.unionByName(incoming_views))
        # Each table uses the old state of those written after it, so a retry can resume at any step.
        if not mart.has_load(load_id):
            partial_users = union_all(
                mart.read_matching(incoming_sessions.select("user_id")),
                _compute_session_deltas(existing_sessions, incoming_sessions),
                merged_views.toDF("user_id", *MOST_VIEWED_COLUMNS),
                fill_missing=True,
            )
            users = scratch.save(
                partial_users.groupBy("user_id").agg(*user_delta_aggregates())
            )
            mart.upsert(
                with_derived_columns(
                    _recompute_last_seen(users, sessions_table, merged_sessions)
                ),
                load_id,
            )
        sessions_table.upsert(merged_sessions, load_id)
        views_table.upsert(merged_views, load_id)


def _compute_session_deltas(
    existing_sessions: DataFrame, incoming_sessions: DataFrame
) -> DataFrame:
    """Compute each incoming session's delta to its user's measures, relative to its stored row."""
    previous_state = existing_sessions.select(*SESSION_KEY, F.struct("*").alias("old"))
    start = F.col("session_start")
    old_start = F.col("old.session_start")
    newly_set_flags = (
        F.col(flag) > F.coalesce(f"old.{flag}", F.lit(0))
        for flag in FUNNEL_FLAG_COLUMNS
    )
    deltas = [F.isnull("old") & all_not_null("session_id"), *newly_set_flags]
    return join_on_keys(incoming_sessions, previous_state, SESSION_KEY, "left").select(
        "user_id",
        *(
            delta.cast("bigint").alias(name)
            for delta, name in zip(deltas, TOTAL_COLUMNS)
        ),
        F.col("session_revenue").alias("lifetime_revenue"),
        *(F.least(start, old_start).alias(name) for name in ACTIVITY_SPAN_COLUMNS),
        F.when(start < old_start, old_start).alias("moved_until"),
    )


def _recompute_last_seen(
    users: DataFrame, sessions_table: KeyedTable, merged_sessions: DataFrame
) -> DataFrame:
    """Recompute ``last_seen`` for users whose latest session start moved earlier."""
    stale_users = users.filter(F.col("last_seen") <= F.col("moved_until")).select(
        "user_id"
    )
    if stale_users.isEmpty():
        return users
    user_sessions = sessions_table.read_matching(stale_users).unionByName(
        make_key_filter(stale_users)(merged_sessions)
    )
    latest_starts = user_activity_span(combine_sessions(user_sessions)).select(
        "user_id", "last_seen"
    )
    joined = join_on_keys(
        users, latest_starts.toDF("user_id", "latest"), ["user_id"], "left"
    )
    return joined.withColumn("last_seen", F.coalesce("latest", "last_seen"))


def _stage_new_loads(warehouse: Warehouse) -> Table:
    """Stage new raw loads as one stg_events load whose id records the last raw version processed."""
    raw_table = warehouse.table("raw_events")
    staging_table = warehouse.table("stg_events")
    load_id_match = _STAGED_LOAD_ID_PATTERN.match(staging_table.last_load_id() or "")
    last_staged_version = int(load_id_match["version"]) if load_id_match else 0
    new_loads = [
        load for load in raw_table.current_loads() if load.version > last_staged_version
    ]
    if new_loads:
        events = stg_events(raw_table.read_loads(*(load.load_id for load in new_loads)))
        write = (
            staging_table.append
            if load_id_match and new_loads[0].mode != REPLACE
            else staging_table.replace
        )
        write(events, f"raw-until-{new_loads[-1].version}-{new_load_id()}")
    return staging_table
