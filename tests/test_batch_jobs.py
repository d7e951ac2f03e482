"""Tests for how warehouse batch jobs handle reruns, retries and interruptions."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from shoptrail.enrichment.backends import RuleBasedBackend
from shoptrail.operators.intents import pending_sessions
from shoptrail.operators.sessions import fct_sessions
from shoptrail.operators.users import session_measures
from shoptrail.plans import dashboard, flow, incremental, labelling, models, monitoring
from shoptrail.queries import dashboard_sql, ingestion_sql, intents_sql, marts_sql
from shoptrail.queries.shared_sql import with_events_cte
from shoptrail.session import settings
from shoptrail.sources.replay import stream_table
from shoptrail.sources.tables import scan_table
from shoptrail.sources.warehouse import Warehouse
from tests.backends import FixedBackend, RecordingBackend
from tests.stops import stopped_after_writing
from tests.support import (
    Event,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_events_df,
    collect_rows,
)


@pytest.fixture
def source(spark, awkward_dir):
    return partial(scan_table, spark, awkward_dir)


@pytest.fixture
def sessions(source):
    return fct_sessions(source("shop_events"))


def test_control_totals_match_across_materializations(warehouse, awkward_dir):
    warehouse.link_sources(awkward_dir, "raw_events")
    mixed = {"stg_events": "table", "fct_sessions": "view", "fct_users": "table"}
    for materialization in ("table", "view", mixed):
        models.build_models(warehouse, materialization)
        totals = models.control_totals(warehouse)
        assert_matches_sql(totals, awkward_dir, marts_sql.MODEL_CONTROL_TOTALS)


def test_incremental_merges_with_retries_match_full_rebuild(
    warehouse, source, awkward_dir
):
    events = source("shop_events")
    loads = [
        events.filter(F.pmod(F.xxhash64("loaded_at"), F.lit(3)) == n) for n in range(3)
    ]
    incremental.init_sessions(warehouse, loads[0])
    incremental.start_users(warehouse, loads[0])
    with stopped_after_writing("user_session_parts"):
        incremental.merge_users(warehouse, loads[1], "load-1")
    for n in (1, 2, 1):
        incremental.merge_sessions(warehouse, loads[n], f"load-{n}")
        incremental.merge_users(warehouse, loads[n], f"load-{n}")
    assert_matches_sql(
        warehouse.read("fct_sessions"), awkward_dir, marts_sql.FCT_SESSIONS
    )
    assert_matches_sql(warehouse.read("fct_users"), awkward_dir, marts_sql.FCT_USERS)


def test_updates_match_full_build_after_rebuild_and_interruptions(
    warehouse, source, awkward_dir
):
    def ingest_batch(batch_id):
        raw = source("raw_events").filter(
            F.pmod(F.xxhash64("loaded_at"), F.lit(4)) == batch_id
        )
        warehouse.table("raw_events").adopt(raw, f"part-{batch_id}")

    ingest_batch(0)
    incremental.update_models(warehouse)
    ingest_batch(1)
    models.build_models(warehouse)
    for batch_id, table in ((2, "fct_sessions"), (3, "stg_events")):
        ingest_batch(batch_id)
        with stopped_after_writing(table):
            incremental.update_models(warehouse)
    for _ in range(2):
        incremental.update_models(warehouse)

    staging_sql = ingestion_sql.STG_EVENTS
    assert len(warehouse.table("stg_events").current_loads()) == 2
    assert_matches_sql(warehouse.read("stg_events"), awkward_dir, staging_sql)
    for mart, sql in (
        ("fct_sessions", marts_sql.FCT_SESSIONS),
        ("fct_users", marts_sql.FCT_USERS),
    ):
        assert_matches_sql(
            warehouse.read(mart), awkward_dir, with_events_cte(staging_sql, sql)
        )


def test_late_event_moves_last_seen_back_to_another_session(spark, warehouse):
    history = [
        Event(session_id="a", event_timestamp=at(50)),
        Event(event_timestamp=at(100)),
    ]
    incremental.start_users(warehouse, make_events_df(spark, history))
    late_events = make_events_df(spark, [Event(event_timestamp=at(10))])
    with stopped_after_writing("fct_users"):
        incremental.merge_users(warehouse, late_events, "late")
    incremental.merge_users(warehouse, late_events, "late")
    columns = ("total_sessions", "most_viewed_product_count", "first_seen", "last_seen")
    assert collect_rows(warehouse.read("fct_users"), *columns) == [
        (2, 3, at(10), at(50))
    ]


def test_catalog_tables_reflect_incremental_updates(spark, source, tmp_path):
    spark.sql(f"CREATE DATABASE updated LOCATION '{tmp_path / 'database'}'")
    open_warehouse = partial(Warehouse, spark, str(tmp_path / "warehouse"))

    def ingest_batch(batch_id):
        raw = source("raw_events").filter(
            F.pmod(F.xxhash64("loaded_at"), F.lit(3)) == batch_id
        )
        open_warehouse().table("raw_events").adopt(raw, f"part-{batch_id}")

    ingest_batch(0)
    models.build_models(open_warehouse("updated"))
    ingest_batch(1)
    incremental.update_models(open_warehouse())
    assert open_warehouse("updated").superseded_folders("fct_sessions") == []
    ingest_batch(2)
    incremental.update_models(open_warehouse("updated"))
    assert len(open_warehouse("updated").superseded_folders("fct_sessions")) == 1
    for name in models.MODELS:
        stored_rows = collect_rows(open_warehouse().read(name))
        assert_same_rows(collect_rows(spark.table(name)), stored_rows)
        assert_same_rows(
            collect_rows(spark.newSession().table(f"updated.{name}")), stored_rows
        )


def test_merge_users_raises_after_full_rebuild(warehouse, source, awkward_dir):
    incremental.start_users(warehouse, source("shop_events"))
    models.build_models(warehouse.link_sources(awkward_dir, "raw_events"))
    with pytest.raises(ValueError, match="start_users"):
        incremental.merge_users(warehouse, source("shop_events"), "load")


def test_labelling_resumes_pending_sessions(
    warehouse, source, sessions, awkward_dir, tmp_path
):
    warehouse.import_sources(awkward_dir, "session_intent")
    for table, limit in (("intent_journal", None), ("session_intent", 20)):
        with stopped_after_writing(table):
            labelling.classify_intent(
                warehouse, sessions, RuleBasedBackend(), limit, 20
            )
    pending = pending_sessions(sessions, warehouse.read("session_intent"))
    pending_count = pending.dropna(subset="session_id").count()
    assert (
        labelling.classify_intent(warehouse, sessions, RuleBasedBackend()).count()
        == pending_count
    )

    backend = RecordingBackend(tmp_path)
    assert labelling.classify_intent(warehouse, sessions, backend).isEmpty()
    assert backend.prompts() == []
    log = warehouse.table("session_intent").read_with_load_ids()
    new_labels = log.filter(F.col("load") != "import").select(
        "session_id", "user_id", "intent"
    )
    assert_matches_sql(new_labels, awkward_dir, intents_sql.NEW_LABELS)
    assert (
        0
        < pending_count
        < new_labels.count()
        == log.count() - source("session_intent").count()
    )


def test_retry_after_backend_failure_does_not_resend_prompts(
    spark, warehouse, tmp_path
):
    events = [Event(session_id=str(n), product_name=str(n)) for n in range(700)]
    sessions = fct_sessions(make_events_df(spark, events))
    failing_backend = RecordingBackend(tmp_path, tasks=1, dies_after=300)
    with pytest.raises(Exception, match="the model has gone"):
        labelling.classify_intent(warehouse, sessions, failing_backend)
    assert 300 <= len(failing_backend.prompts()) < 700

    backend = RecordingBackend(tmp_path)
    labels = labelling.classify_intent(
        Warehouse(spark, warehouse.root), sessions, backend
    )
    assert (
        labels.count() == len(backend.prompts()) == len(set(backend.prompts())) == 700
    )


def test_limit_keeps_rows_with_same_session_id_together(spark, warehouse):
    keys = [(None, "u"), ("a", "u"), ("b", "u"), ("b", "v"), ("c", "u")]
    sessions = fct_sessions(
        make_events_df(spark, [Event(session_id=s, user_id=u) for s, u in keys])
    )
    for expected in (keys[1:4], keys[4:], []):
        labels = labelling.classify_intent(
            warehouse, sessions, RuleBasedBackend(), limit=2
        )
        assert sorted(collect_rows(labels, "session_id", "user_id")) == expected


def test_unparseable_replies_are_logged_and_not_retried(warehouse, sessions):
    labels = labelling.classify_intent(warehouse, sessions, FixedBackend("No idea."))
    assert set(collect_rows(labels, "intent")) == {("unclassified",)}
    assert labels.filter(F.isnull("classified_at")).isEmpty()
    assert labelling.classify_intent(warehouse, sessions, RuleBasedBackend()).isEmpty()


def test_relabelled_sessions_are_no_longer_stale(
    warehouse, source, awkward_dir, tmp_path
):
    warehouse.import_sources(awkward_dir, "session_intent")
    backend = RecordingBackend(tmp_path)
    stale_count = labelling.relabel_stale_intents(
        warehouse, source("shop_events"), backend
    ).count()
    assert labelling.relabel_stale_intents(
        warehouse, source("shop_events"), backend
    ).isEmpty()
    assert 0 < len(backend.prompts()) <= stale_count
    assert (
        warehouse.read("session_intent").count()
        == source("session_intent").count() + stale_count
    )


def test_reply_merge_is_order_independent_and_idempotent(
    warehouse, source, awkward_dir
):
    labelling.init_current_intents(warehouse, source("session_intent"))
    is_recent = F.col("reply_id") >= 45
    for n, predicate in enumerate([is_recent, ~is_recent, is_recent]):
        labelling.merge_intent_replies(
            warehouse, source("model_replies").filter(predicate), f"load-{n}"
        )
    assert_matches_sql(
        warehouse.read("current_intents"), awkward_dir, intents_sql.CURRENT_INTENTS
    )


def test_anomaly_detection_is_idempotent_per_run_id(warehouse, sessions, tmp_path):
    backend = RecordingBackend(tmp_path)
    detect = partial(
        monitoring.detect_anomalies,
        warehouse,
        sessions,
        session_measures(sessions),
        backend,
    )
    anomaly_count = detect(run_id="monday").count()
    prompt_count = len(backend.prompts())

    assert detect(run_id="monday").count() == anomaly_count > 0
    assert detect(skip_existing=True).isEmpty()
    assert (warehouse.read("session_anomalies").count(), len(backend.prompts())) == (
        anomaly_count,
        prompt_count,
    )

    detect(run_id="tuesday")
    assert (
        collect_rows(monitoring.compact_anomaly_log(warehouse), "times_flagged")
        == [(2,)] * anomaly_count
    )


def test_missing_logs_produce_empty_panels(warehouse, awkward_dir):
    models.build_models(warehouse.link_sources(awkward_dir, "raw_events"))
    panels = dashboard.refresh_dashboard(warehouse)
    empty_panels = {name for name in panels if warehouse.read(name).isEmpty()}
    assert empty_panels == {"intent_breakdown", "recent_intents", "anomaly_feed"}
    assert collect_rows(warehouse.read("anomaly_summary")) == [(None, 0)]


def test_panels_refresh_atomically_and_display_sorted_rows(
    warehouse, source, awkward_dir
):
    models.build_models(warehouse.link_sources(awkward_dir, "raw_events"))
    dashboard.refresh_dashboard(warehouse)
    warehouse.link_sources(awkward_dir, "session_anomalies")
    with stopped_after_writing("anomaly_feed"):
        dashboard.refresh_dashboard(warehouse)
    assert collect_rows(warehouse.read("anomaly_summary")) == [(None, 0)]
    assert warehouse.read("anomaly_feed").isEmpty()

    with settings(warehouse.spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        dashboard.refresh_dashboard(warehouse)
    displayed = collect_rows(
        dashboard.read_for_display(warehouse, "anomaly_feed"), "flagged_at"
    )
    assert displayed == sorted(
        collect_rows(source("session_anomalies"), "flagged_at"), reverse=True
    )


def test_flow_recovers_from_interruption_at_every_stage(spark, warehouse, awkward_dir):
    warehouse.import_sources(awkward_dir, "raw_events", *flow.LOG_TABLES)

    def run_flow():
        reopened = Warehouse(spark, warehouse.root)
        messages = stream_table(reopened, awkward_dir, "topic_messages")
        return flow.topic_to_dashboard(
            reopened, messages, RuleBasedBackend(), run_id="night"
        )

    for table in ("quarantine", "raw_events", "fct_sessions", *flow.LOG_TABLES):
        with stopped_after_writing(table):
            run_flow()
    assert_matches_sql(run_flow(), awkward_dir, dashboard_sql.FLOW_ROW_COUNTS)
