"""Compare each deterministic query with its DuckDB reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from shoptrail.queries import (
    anomalies,
    anomalies_sql,
    behaviour,
    behaviour_sql,
    dashboard,
    dashboard_sql,
    ingestion,
    ingestion_sql,
    intents,
    intents_sql,
    live,
    live_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
)
from shoptrail.queries.listing import all_queries
from tests.support import assert_matches_sql, collect_rows

UNORDERED_QUERIES = {
    ingestion.read_event_stream: ingestion_sql.TOPIC_POSITIONS,
    ingestion.decode_events: ingestion_sql.DECODED_EVENTS,
    ingestion.rejected_messages: ingestion_sql.REJECTED_MESSAGES,
    ingestion.scan_raw_table: ingestion_sql.RAW_TABLE,
    ingestion.flatten_events: ingestion_sql.FLATTENED_EVENTS,
    ingestion.stg_events: ingestion_sql.STG_EVENTS,
    ingestion.filter_events: ingestion_sql.VIEW_EVENTS,
    ingestion.all_events: ingestion_sql.ALL_EVENTS,
    ingestion.append_staged_events: ingestion_sql.HISTORY_BY_DATE,
    ingestion.dedup_events: ingestion_sql.DEDUPLICATED_EVENTS,
    marts.fct_sessions: marts_sql.FCT_SESSIONS,
    marts.stored_sessions: marts_sql.FCT_SESSIONS,
    marts.session_funnel_flags: marts_sql.SESSION_FUNNEL_FLAGS,
    marts.session_products: marts_sql.SESSION_PRODUCTS,
    marts.session_revenue: marts_sql.SESSION_REVENUE,
    marts.session_timing: marts_sql.SESSION_TIMING,
    marts.fct_users: marts_sql.FCT_USERS,
    marts.user_totals: marts_sql.USER_TOTALS,
    marts.user_purchase_rate: marts_sql.USER_PURCHASE_RATE,
    marts.user_activity_span: marts_sql.USER_ACTIVITY_SPAN,
    marts.user_product_views: marts_sql.USER_PRODUCT_VIEWS,
    marts.most_viewed_product: marts_sql.MOST_VIEWED_PRODUCT,
    marts.attach_most_viewed: marts_sql.TOTALS_WITH_MOST_VIEWED,
    marts.build_models: marts_sql.MODEL_CONTROL_TOTALS,
    marts.upsert_fct_sessions: marts_sql.MERGED_SESSIONS,
    marts.upsert_fct_users: marts_sql.MERGED_USERS,
    dashboard.kpi_summary: dashboard_sql.KPI_SUMMARY,
    dashboard.kpi_cards: dashboard_sql.KPI_CARDS,
    dashboard.conversion_funnel: dashboard_sql.CONVERSION_FUNNEL,
    dashboard.intent_details: dashboard_sql.INTENT_DETAILS,
    dashboard.anomaly_feed: dashboard_sql.ANOMALY_FEED,
    dashboard.refresh_dashboard: dashboard_sql.PANEL_FIGURES,
    dashboard.topic_to_dashboard: dashboard_sql.FLOW_ROW_COUNTS,
    intents.pending_sessions: intents_sql.PENDING_SESSIONS,
    intents.next_intent_batch: intents_sql.NEXT_INTENT_BATCH,
    intents.parse_intent_replies: intents_sql.PARSED_REPLIES,
    intents.log_intent_replies: intents_sql.LOG_WITH_REPLIES,
    intents.relabel_stale_intents: intents_sql.RELABELLED_SESSIONS,
    intents.merge_intent_replies: intents_sql.CURRENT_INTENTS,
    intents.intent_label_audit: intents_sql.INTENT_LABEL_AUDIT,
    intents.intent_outcomes: intents_sql.INTENT_OUTCOMES,
    anomalies.fast_purchase_anomalies: anomalies_sql.FAST_PURCHASE_HITS,
    anomalies.high_activity_anomalies: anomalies_sql.HIGH_ACTIVITY_HITS,
    anomalies.perfect_conversion_anomalies: anomalies_sql.PERFECT_CONVERSION_HITS,
    anomalies.compact_anomaly_log: anomalies_sql.FOLDED_ANOMALY_LOG,
    anomalies.kpis_by_flag_status: anomalies_sql.KPIS_BY_FLAG_STATUS,
    anomalies.backtest_activity_rule: anomalies_sql.ACTIVITY_RULE_BY_DAY,
    anomalies.peel_activity_outliers: anomalies_sql.ITERATIVE_OUTLIERS,
    anomalies.traffic_spikes: anomalies_sql.TRAFFIC_SPIKES,
    anomalies.linked_accounts: anomalies_sql.LINKED_ACCOUNTS,
    anomalies.flag_proximity: anomalies_sql.FLAG_PROXIMITY,
    quality.check_null_critical_fields: quality_sql.NULL_CRITICAL_FIELDS_CHECK,
    quality.check_duplicate_events: quality_sql.DUPLICATE_EVENTS_CHECK,
    quality.check_negative_duration: quality_sql.NEGATIVE_DURATION_CHECK,
    quality.check_unclassified_intents: quality_sql.UNCLASSIFIED_INTENTS_CHECK,
    quality.check_unique: quality_sql.REPEATED_EVENT_IDS,
    quality.check_not_null: quality_sql.EVENTS_WITHOUT_SESSION,
    quality.model_column_tests: quality_sql.MODEL_COLUMN_TESTS,
    quality.daily_raw_quality: quality_sql.DAILY_RAW_QUALITY,
    quality.raw_schema_drift: quality_sql.RAW_SCHEMA_DRIFT,
    quality.staging_cast_failures: quality_sql.STAGING_CAST_FAILURES,
    quality.reconcile_event_ids: quality_sql.EVENT_IDS_BY_LAYER,
    quality.invalid_sessions: quality_sql.INVALID_SESSIONS,
    quality.catalog_mismatches: quality_sql.CATALOG_MISMATCHES,
    quality.revenue_restatement: quality_sql.REVENUE_RESTATEMENT,
    quality.quality_incidents: quality_sql.QUALITY_INCIDENTS,
    behaviour.daily_kpis: behaviour_sql.DAILY_KPIS,
    behaviour.retention_cohorts: behaviour_sql.RETENTION_COHORTS,
    behaviour.customer_value_scores: behaviour_sql.CUSTOMER_VALUE_SCORES,
    behaviour.ordered_funnel: behaviour_sql.ORDERED_FUNNEL,
    behaviour.event_transitions: behaviour_sql.EVENT_TRANSITIONS,
    behaviour.abandoned_carts: behaviour_sql.ABANDONED_CARTS,
    behaviour.purchase_attribution: behaviour_sql.PURCHASE_ATTRIBUTION,
    behaviour.product_funnel: behaviour_sql.PRODUCT_FUNNEL,
    behaviour.product_history: behaviour_sql.PRODUCT_HISTORY,
    behaviour.co_viewed_products: behaviour_sql.CO_VIEWED_PRODUCTS,
    live.stream_stg_events: live_sql.STAGED_MESSAGES,
    live.stream_dedup_events: live_sql.UNIQUE_EVENTS,
    live.stream_fct_sessions: marts_sql.FCT_SESSIONS,
    live.stream_fct_users: marts_sql.FCT_USERS,
    live.stream_live_kpis: live_sql.TOPIC_KPIS,
    live.stream_quality_monitor: live_sql.HOURLY_TOPIC_QUALITY,
    live.stream_fast_purchase_alerts: live_sql.FAST_PURCHASE_ALERTS,
    live.stream_user_bursts: live_sql.USER_BURSTS,
    live.stream_trending_products: live_sql.TRENDING_PRODUCTS,
    live.stream_cart_conversions: live_sql.CART_CONVERSIONS,
    live.stream_user_visits: live_sql.USER_VISITS,
    live.stream_marts_from_topic: live_sql.LIVE_TABLE_TOTALS,
}

ORDERED_QUERIES = {
    dashboard.recent_sessions: dashboard_sql.RECENT_SESSIONS,
    dashboard.top_users: dashboard_sql.TOP_USERS,
    dashboard.top_products: dashboard_sql.TOP_PRODUCTS,
    dashboard.recent_intents: dashboard_sql.RECENT_INTENTS,
    dashboard.intent_breakdown: dashboard_sql.INTENT_BREAKDOWN,
    dashboard.anomaly_summary: dashboard_sql.ANOMALY_SUMMARY,
}

# These queries return an extra trailing free-text column that is not compared with the SQL.
FREE_TEXT_QUERIES = {
    intents.intent_prompts: intents_sql.SESSION_TEXTS,
    intents.classify_intent: intents_sql.NEW_LABELS,
    anomalies.detect_anomalies: anomalies_sql.RULE_HITS,
    anomalies.flag_new_anomalies: anomalies_sql.NEW_HITS,
    anomalies.explain_anomalies: anomalies_sql.DISTINCT_FINDINGS,
    quality.explain_quality_failures: quality_sql.CHECK_OUTCOMES,
    quality.quality_report: quality_sql.CHECK_OUTCOMES,
    live.stream_session_intent: live_sql.SESSION_LABELS,
}


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected tests' queries concurrently, since no single query saturates the cores."""

    def run_query(query, data_dir):
        df = query(spark, data_dir)
        return spark.createDataFrame(df.toArrow(), df.schema)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, query, tables):
    return runs[query, tables].result()


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


with_nonempty_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir"]
)


@with_nonempty_datasets
@pytest.mark.parametrize("query", UNORDERED_QUERIES)
def test_matches_sql(result, data_dir, query):
    assert_matches_sql(result, data_dir, UNORDERED_QUERIES[query])


@with_nonempty_datasets
@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_matches_sql_including_row_order(result, data_dir, query):
    assert_matches_sql(result, data_dir, ORDERED_QUERIES[query], ordered=True)


@with_nonempty_datasets
@pytest.mark.parametrize("query", FREE_TEXT_QUERIES)
def test_matches_sql_excluding_free_text_column(result, data_dir, query):
    text_column = result.columns[-1]
    assert_matches_sql(result.drop(text_column), data_dir, FREE_TEXT_QUERIES[query])
    needs_text = (
        F.col("status") == "FAIL" if "status" in result.columns else F.lit(True)
    )
    for is_required, text in collect_rows(result.select(needs_text, text_column)):
        assert text.strip() if is_required else text is None


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("query", list(all_queries().values()))
def test_empty_tables(result, data_dir, query):
    if query in FREE_TEXT_QUERIES:
        assert_matches_sql(
            result.drop(result.columns[-1]), data_dir, FREE_TEXT_QUERIES[query]
        )
    elif reference_sql := (UNORDERED_QUERIES | ORDERED_QUERIES).get(query):
        assert_matches_sql(result, data_dir, reference_sql)
    else:
        assert collect_rows(result) == []
