"""Tests for streaming jobs: crash recovery and late-event handling across micro-batches."""

from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.enrichment.backends import RuleBasedBackend
from shoptrail.plans.incremental import init_sessions
from shoptrail.queries import ingestion_sql, live_sql, marts_sql
from shoptrail.schemas import EVENTS
from shoptrail.sources.replay import stream_table
from shoptrail.sources.tables import scan_table
from shoptrail.streaming import (
    activity,
    alerts,
    history,
    ingest,
    live_tables,
    marts,
    runner,
    users,
)
from tests.backends import RecordingBackend
from tests.stops import stopped_after_writing
from tests.support import (
    Event,
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    connect_duckdb,
    make_events_df,
    collect_rows,
    write_sources,
)

label_sessions = partial(marts.stream_session_intent, backend=RuleBasedBackend())

MESSAGE_JOBS = {
    "live_events": (ingest.stream_stg_events, live_sql.STAGED_MESSAGES),
    "topic_positions": (ingest.track_topic, ingestion_sql.TOPIC_POSITIONS),
    "live_kpis": (marts.stream_live_kpis, live_sql.TOPIC_KPIS),
    "hourly_topic_quality": (
        alerts.stream_quality_monitor,
        live_sql.HOURLY_TOPIC_QUALITY,
    ),
}
EVENT_JOBS = {
    "unique_events": (ingest.stream_dedup_events, live_sql.UNIQUE_EVENTS),
    "fct_sessions": (marts.stream_fct_sessions, marts_sql.FCT_SESSIONS),
    "fct_users": (users.stream_fct_users, marts_sql.FCT_USERS),
    "live_intents": (label_sessions, live_sql.SESSION_LABELS),
    "fast_purchase_alerts": (
        alerts.stream_fast_purchase_alerts,
        live_sql.FAST_PURCHASE_ALERTS,
    ),
    "user_bursts": (alerts.stream_user_bursts, live_sql.USER_BURSTS),
    "trending_products": (
        activity.stream_trending_products,
        live_sql.TRENDING_PRODUCTS,
    ),
    "cart_conversions": (activity.stream_cart_conversions, live_sql.CART_CONVERSIONS),
    "user_visits": (activity.stream_user_visits, live_sql.USER_VISITS),
}
JOBS = MESSAGE_JOBS | EVENT_JOBS


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that runs a job on one micro-batch of events. Each call restarts the job."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    file_ids = count()

    def run_batch(job, *events):
        pq.write_table(
            arrow_table(events, EVENTS), input_dir / f"{next(file_ids)}.parquet"
        )
        job(
            warehouse, spark.readStream.schema(EVENTS).parquet(str(input_dir))
        ).awaitTermination()

    return run_batch


@pytest.mark.parametrize("table", JOBS)
def test_job_recovers_from_crash_between_write_and_commit(
    warehouse, awkward_dir, table
):
    job, reference_sql = JOBS[table]
    source = "topic_messages" if table in MESSAGE_JOBS else "shop_events"
    stream = stream_table(warehouse, awkward_dir, source)
    with stopped_after_writing(table, times=2):
        job(warehouse, stream).awaitTermination()
    job(warehouse, stream).awaitTermination()
    columns = connect_duckdb(awkward_dir).sql(reference_sql).columns
    assert_matches_sql(
        warehouse.read(table).select(*columns), awkward_dir, reference_sql
    )


@pytest.mark.parametrize("table", ["fct_users", "cart_conversions", "user_visits"])
def test_compaction_between_batches_preserves_results(
    warehouse, awkward_dir, monkeypatch, table
):
    monkeypatch.setattr("shoptrail.sources.stored.COMPACTION_INTERVAL", 2)
    job, reference_sql = JOBS[table]
    job(
        warehouse, stream_table(warehouse, awkward_dir, "shop_events")
    ).awaitTermination()
    assert warehouse.table(table).superseded_loads()
    assert_matches_sql(warehouse.read(table), awkward_dir, reference_sql)


def test_live_table_streams_stop_and_resume_together(spark, warehouse, awkward_dir):
    stream = stream_table(warehouse, awkward_dir, "topic_messages")
    with stopped_after_writing("session_starts", times=2):
        live_tables.run_live_table_streams(warehouse, stream, RuleBasedBackend())
    assert spark.streams.active == []
    live_tables.run_live_table_streams(warehouse, stream, RuleBasedBackend())
    totals_df = live_tables.live_table_totals(warehouse)
    assert_matches_sql(totals_df, awkward_dir, live_sql.LIVE_TABLE_TOTALS)
    rejected_rows = (
        connect_duckdb(awkward_dir).sql(ingestion_sql.REJECTED_MESSAGES).fetchall()
    )
    assert warehouse.read("live_quarantine").count() == len(rejected_rows)


def test_messages_are_ingested_or_quarantined_exactly_once(
    spark, warehouse, awkward_dir
):
    stream = stream_table(warehouse, awkward_dir, "topic_messages")
    with stopped_after_writing("quarantine", times=2):
        ingest.ingest_raw_events(warehouse, stream).awaitTermination()
    for _ in range(2):
        ingest.ingest_raw_events(warehouse, stream).awaitTermination()

    source_df = scan_table(spark, awkward_dir, "topic_messages")
    raw_df = warehouse.read("raw_events")
    quarantine_df = warehouse.read("quarantine")
    key_columns = ("topic_partition", "topic_offset")
    written_keys = collect_rows(raw_df, *key_columns) + collect_rows(
        quarantine_df, *key_columns
    )
    assert_same_rows(written_keys, collect_rows(source_df, *key_columns))
    assert set(collect_rows(quarantine_df, *source_df.columns)) <= set(
        collect_rows(source_df)
    )
    assert (None,) not in collect_rows(raw_df, "loaded_at")


def test_history_resumes_idempotently_with_different_batch_counts(
    spark, warehouse, awkward_dir
):
    def load_history(num_batches):
        history.initialize_history(
            warehouse, scan_table(spark, awkward_dir, "shop_events")
        )
        stream = stream_table(warehouse, awkward_dir, "raw_events", num_batches)
        history.append_staged_events(warehouse, stream).awaitTermination()

    with stopped_after_writing("event_history", times=3):
        load_history(num_batches=5)
    for num_batches in (2, 1):
        load_history(num_batches)
        counts_df = history.history_by_date(warehouse)
        assert_matches_sql(counts_df, awkward_dir, ingestion_sql.HISTORY_BY_DATE)
    assert all(
        "/event_date=" in path for path in warehouse.read("event_history").inputFiles()
    )


def test_stream_with_trigger_interval_stays_active(warehouse, awkward_dir):
    stream = stream_table(warehouse, awkward_dir, "topic_messages")
    query = ingest.track_topic(warehouse, stream, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    positions_df = warehouse.read("topic_positions")
    assert_matches_sql(positions_df, awkward_dir, ingestion_sql.TOPIC_POSITIONS)


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, warehouse, awkward_dir
):
    query = ingest.track_topic(
        warehouse, stream_table(warehouse, awkward_dir, "topic_messages")
    )
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_STORE_CONF)


def test_restart_fails_when_checkpoint_is_missing(spark, warehouse, deliver):
    warehouse.table("unique_events").append(
        make_events_df(spark, [Event()]), "unique_events-0"
    )
    with pytest.raises(ValueError, match="checkpoint is gone"):
        deliver(ingest.stream_dedup_events, Event())


def test_session_stream_rejects_mart_built_by_another_job(spark, warehouse, deliver):
    init_sessions(warehouse, make_events_df(spark, [Event()]))
    with pytest.raises(ValueError, match="has not seen"):
        deliver(marts.stream_fct_sessions, Event())


def test_fast_purchase_alert_is_emitted_immediately_and_retracted_by_late_event(
    warehouse, deliver
):
    steps = [
        (Event(event_timestamp=at(0.1)), []),
        (Event(event_type="purchase", event_timestamp=at(2.9)), [(2, 2)]),
        (Event(event_timestamp=None), [(2, 3)]),
        (Event(event_timestamp=at(-0.1)), []),
    ]
    for event, expected in steps:
        deliver(alerts.stream_fast_purchase_alerts, event)
        alerts_df = warehouse.read("fast_purchase_alerts")
        assert (
            collect_rows(alerts_df, "session_duration_seconds", "total_events")
            == expected
        )


def test_late_event_counts_toward_burst_threshold(warehouse, deliver):
    deliver(
        alerts.stream_user_bursts, *[Event()] * 19, Event(event_timestamp=at(days=30))
    )
    assert warehouse.read("user_bursts").isEmpty()
    deliver(
        alerts.stream_user_bursts, *(Event(event_timestamp=at(s)) for s in (59.9, 60))
    )
    assert collect_rows(warehouse.read("user_bursts")) == [
        ("u", at(0), 20, at(0), at(59.9))
    ]


def test_late_event_moves_last_seen_earlier(warehouse, deliver):
    for ts in (at(100), at(40)):
        deliver(users.stream_fct_users, Event(event_timestamp=ts))
        assert collect_rows(
            warehouse.read("fct_users"), "total_sessions", "last_seen"
        ) == [(1, ts)]


@pytest.mark.parametrize("table", ["fct_users", "user_visits", "trending_products"])
def test_small_batch_does_not_scan_historical_files(
    warehouse, deliver, tmp_path, table
):
    job, reference_sql = JOBS[table]
    past_events = [
        Event(session_id=str(day), event_timestamp=at(days=day))
        for day in range(0, 30, 3)
    ]
    new_event = Event(session_id="3", event_type="view", event_timestamp=at(days=90))
    deliver(job, *past_events)
    # Temporarily corrupt the existing Parquet files so that any attempt to read them fails.
    original_contents = {
        path: path.read_bytes() for path in Path(warehouse.root).rglob("*.parquet")
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    deliver(job, new_event)
    for path, content in original_contents.items():
        path.write_bytes(content)
    all_events_dir = write_sources(
        tmp_path / "everything", shop_events=[*past_events, new_event]
    )
    assert_matches_sql(warehouse.read(table), all_events_dir, reference_sql)


def test_new_event_extends_multi_week_visit(warehouse, deliver):
    timestamps = [at(minutes=25 * n) for n in range(1500)]
    for batch in (
        timestamps[10:20],
        timestamps[20:-1],
        timestamps[:10],
        timestamps[-1:],
    ):
        deliver(
            activity.stream_user_visits, *(Event(event_timestamp=ts) for ts in batch)
        )
    assert collect_rows(warehouse.read("user_visits")) == [
        ("u", timestamps[0], timestamps[-1], 1500, 0.0)
    ]


def test_slow_purchase_writes_no_alert_rows(warehouse, deliver):
    purchase = Event(event_type="purchase", event_timestamp=at(60))
    deliver(alerts.stream_fast_purchase_alerts, Event(), purchase)
    assert warehouse.table("fast_purchase_alerts").read_with_load_ids().isEmpty()


def test_late_events_merge_and_extend_visits(warehouse, deliver):
    steps = [
        ([0, 60], [(0, 0, 1), (60, 60, 1)]),
        ([30], [(0, 60, 3)]),
        ([-30], [(-30, 60, 4)]),
    ]
    for minutes, expected in steps:
        events = [Event(event_timestamp=at(minutes=m)) for m in minutes]
        deliver(activity.stream_user_visits, *events)
        assert_same_rows(
            collect_rows(
                warehouse.read("user_visits"),
                "visit_start",
                "visit_end",
                "total_events",
            ),
            [
                (at(minutes=start), at(minutes=end), event_count)
                for start, end, event_count in expected
            ],
        )


def test_purchases_match_carts_regardless_of_arrival_order(warehouse, deliver):
    steps = [
        ("purchase", [40], {}),
        ("add_to_cart", [9, 10], {9: None, 10: 40}),
        ("purchase", [35], {9: 35, 10: 35}),
    ]
    for event_type, minutes, expected in steps:
        events = [
            Event(event_type=event_type, event_timestamp=at(minutes=m)) for m in minutes
        ]
        deliver(activity.stream_cart_conversions, *events)
        assert dict(
            collect_rows(
                warehouse.read("cart_conversions"), "carted_at", "purchased_at"
            )
        ) == {
            at(minutes=cart): purchase and at(minutes=purchase)
            for cart, purchase in expected.items()
        }


def test_product_entering_top_n_includes_earlier_views(warehouse, deliver):
    job = partial(activity.stream_trending_products, n=1)
    for product_ids, expected_top in [("aaabb", ("a", 3)), ("bb", ("b", 4))]:
        deliver(job, *(Event(product_id=product_id) for product_id in product_ids))
        assert (
            collect_rows(warehouse.read("trending_products"), "product_id", "views")
            == [expected_top] * 4
        )


def test_intent_backend_is_called_only_when_session_changes(
    warehouse, deliver, tmp_path
):
    backend = RecordingBackend(tmp_path)
    steps = [
        (Event(event_type="search"), "browsing", 1),
        (Event(product_name=None), "browsing", 2),
        (Event(), "browsing", 3),
        (Event(), "browsing", 3),
        (Event(event_timestamp=at(10)), "comparison_shopping", 4),
        (Event(event_timestamp=at(5), product_name="Desk"), "comparison_shopping", 4),
        (Event(event_type="add_to_cart"), "abandoned_cart", 5),
        (Event(event_timestamp=at(-300)), "ready_to_buy", 6),
        (Event(event_type="purchase"), "ready_to_buy", 7),
    ]
    for event, expected_intent, expected_calls in steps:
        deliver(partial(marts.stream_session_intent, backend=backend), event)
        assert collect_rows(warehouse.read("live_intents"), "intent") == [
            (expected_intent,)
        ]
        assert len(backend.prompts()) == expected_calls
