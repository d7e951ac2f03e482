"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.enrichment.backends import ChatBackend, ModelBackend, RuleBasedBackend
from shoptrail.functions.text import FAIL
from shoptrail.operators.checks import run_column_tests
from shoptrail.operators.staging import staged_messages
from shoptrail.plans import dashboard, flow, incremental, labelling, models, monitoring
from shoptrail.queries.listing import all_queries
from shoptrail.schemas import SOURCE_TABLES, WAREHOUSE_TABLES
from shoptrail.session import build_session
from shoptrail.sources.tables import scan_table
from shoptrail.sources.topic import FolderTopic, KafkaTopic, Topic, publish_events
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import alerts, ingest, marts
from shoptrail.streaming.live_tables import EVENT_STREAMS, run_live_table_streams

# Streaming jobs that consume raw messages, keyed by target table.
MESSAGE_STREAMS = {
    "raw_events": ingest.ingest_raw_events,
    "live_events": ingest.stream_stg_events,
    "topic_positions": ingest.track_topic,
    "live_kpis": marts.stream_live_kpis,
    "hourly_topic_quality": alerts.stream_quality_monitor,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    return options.run(spark or build_session(), options) or 0


def _run_import(spark: SparkSession, options: Namespace) -> None:
    """Copy an existing raw table or logs into the warehouse, once."""
    _create_warehouse(spark, options).import_sources(options.data_dir, *options.tables)


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Replay the table shop_events as messages on the topic."""
    publish_events(
        scan_table(spark, options.data_dir, "shop_events"), _create_topic(options)
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Stream updates from the topic into one table."""
    stream_df = _create_topic(options).read_stream(spark)
    if options.table in MESSAGE_STREAMS:
        job = MESSAGE_STREAMS[options.table]
    else:
        job = EVENT_STREAMS[options.table]
        stream_df = staged_messages(stream_df)
    if job is marts.stream_session_intent:
        job = partial(job, backend=_create_backend(options))
    job(
        _create_warehouse(spark, options), stream_df, interval=options.every
    ).awaitTermination()


def _run_live(spark: SparkSession, options: Namespace) -> None:
    """Stream updates from the topic into the marts, alerts, labels, rankings, carts and visits."""
    messages_df = _create_topic(options).read_stream(spark)
    run_live_table_streams(
        _create_warehouse(spark, options),
        messages_df,
        _create_backend(options),
        options.every,
    )


def _run_build(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the staged events and both marts from the raw table."""
    warehouse = _create_warehouse(spark, options)
    models.build_models(warehouse)
    _show_rows(models.control_totals(warehouse))


def _run_update(spark: SparkSession, options: Namespace) -> None:
    """Incrementally merge the raw table's new loads into the staged events and both marts."""
    incremental.update_models(_create_warehouse(spark, options))


def _run_tests(spark: SparkSession, options: Namespace) -> int:
    """Run the tests declared on the models' columns. The exit status is 1 if any fails."""
    results_df = run_column_tests(
        models.MODEL_TESTS, _create_warehouse(spark, options).read
    ).cache()
    _show_rows(results_df)
    return int(not results_df.filter(F.col("status") == FAIL).isEmpty())


def _run_classify(spark: SparkSession, options: Namespace) -> None:
    """Label the sessions that have no intent yet."""
    warehouse = _create_warehouse(spark, options)
    sessions_df = warehouse.read("fct_sessions")
    labels_df = labelling.classify_intent(
        warehouse,
        sessions_df,
        _create_backend(options),
        options.limit,
        options.batch_size,
    )
    _show_rows(labels_df)


def _run_relabel(spark: SparkSession, options: Namespace) -> None:
    """Relabel sessions that received new events since they were last labelled."""
    warehouse = _create_warehouse(spark, options)
    events_df = warehouse.read("stg_events")
    _show_rows(
        labelling.relabel_stale_intents(warehouse, events_df, _create_backend(options))
    )


def _run_detect(spark: SparkSession, options: Namespace) -> None:
    """Flag and explain bot-like sessions and users."""
    warehouse = _create_warehouse(spark, options)
    mart_dfs = warehouse.read("fct_sessions"), warehouse.read("fct_users")
    anomalies_df = monitoring.detect_anomalies(
        warehouse, *mart_dfs, _create_backend(options), skip_existing=options.only_new
    )
    _show_rows(anomalies_df)


def _run_checks(spark: SparkSession, options: Namespace) -> None:
    """Run the data-quality checks and explain the failures."""
    _show_rows(
        monitoring.quality_report(
            _create_warehouse(spark, options), _create_backend(options)
        )
    )


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh the dashboard's panels."""
    panels = dashboard.refresh_dashboard(_create_warehouse(spark, options))
    _show_rows(dashboard.panel_figures(panels))


def _run_flow(spark: SparkSession, options: Namespace) -> None:
    """Run the full pipeline from topic to dashboard. Reuse a run id to resume a stopped run."""
    warehouse = _create_warehouse(spark, options)
    messages_df = _create_topic(options).read_stream(spark)
    growth_df = flow.topic_to_dashboard(
        warehouse,
        messages_df,
        _create_backend(options),
        options.run_id,
        options.incremental,
    )
    _show_rows(growth_df)


def _run_show(spark: SparkSession, options: Namespace) -> None:
    """Print the first rows of a table or panel."""
    _show_rows(
        dashboard.read_for_display(_create_warehouse(spark, options), options.table)
    )


def _run_superseded(spark: SparkSession, options: Namespace) -> None:
    """List the folders of a table whose data files are no longer needed. Nothing is deleted."""
    for folder in _create_warehouse(spark, options).superseded_folders(options.table):
        print(folder)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a folder of source tables."""
    query = all_queries()[options.name]
    if options.model_url and "backend" in inspect.signature(query).parameters:
        query = partial(query, backend=_create_backend(options))
    result_df = query(spark, options.data_dir)
    if options.output is None:
        _show_rows(result_df)
    else:
        result_df.write.parquet(options.output)


def _show_rows(df: DataFrame) -> None:
    df.show(n=40, truncate=80)


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _create_topic(options: Namespace) -> Topic:
    return (
        KafkaTopic(options.kafka, options.topic)
        if options.kafka
        else FolderTopic(options.topic)
    )


def _create_backend(options: Namespace) -> ModelBackend:
    if options.stand_in:
        return RuleBasedBackend()
    if not (options.model_url and options.model):
        raise SystemExit(
            "Name a model with --model-url and --model, or pass --stand-in."
        )
    return ChatBackend(
        options.model_url,
        options.model,
        options.model_tasks,
        api_key_variable=options.key_variable,
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse.add_argument(
        "--database", help="existing database to list models and panels in"
    )
    sources = argparse.ArgumentParser(add_help=False)
    sources.add_argument(
        "--data-dir", required=True, help="folder of the source tables"
    )
    topic = argparse.ArgumentParser(add_help=False)
    topic.add_argument(
        "--topic", required=True, help="a folder, or a topic's name with --kafka"
    )
    topic.add_argument("--kafka", metavar="SERVERS", help="Kafka's bootstrap servers")
    model = argparse.ArgumentParser(add_help=False)
    model.add_argument("--model-url", help="address of a chat-completions endpoint")
    model.add_argument("--model", help="name of the model at that endpoint")
    model.add_argument(
        "--model-tasks", type=int, default=ChatBackend.tasks, help="calling tasks"
    )
    model.add_argument(
        "--key-variable", help="environment variable with its key, on the executors"
    )
    model.add_argument(
        "--stand-in", action="store_true", help="answer by fixed rules instead"
    )

    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    importable_tables = sorted(SOURCE_TABLES.keys() & WAREHOUSE_TABLES.keys())
    import_parser = add_command("import", _run_import, warehouse, sources)
    import_parser.add_argument("tables", nargs="+", choices=importable_tables)
    add_command("publish", _run_publish, sources, topic)
    stream_parser = add_command("stream", _run_stream, warehouse, topic, model)
    stream_parser.add_argument("table", choices=[*MESSAGE_STREAMS, *EVENT_STREAMS])
    for cmd_parser in (
        stream_parser,
        add_command("live", _run_live, warehouse, topic, model),
    ):
        cmd_parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    add_command("build", _run_build, warehouse)
    add_command("update", _run_update, warehouse)
    add_command("test", _run_tests, warehouse)
    classify_parser = add_command("classify", _run_classify, warehouse, model)
    classify_parser.add_argument(
        "--limit", type=int, help="label only this many sessions"
    )
    classify_parser.add_argument("--batch-size", type=int, help="replies per commit")
    add_command("relabel", _run_relabel, warehouse, model)
    detect_parser = add_command("detect", _run_detect, warehouse, model)
    detect_parser.add_argument(
        "--only-new", action="store_true", help="skip hits that are logged"
    )
    add_command("check", _run_checks, warehouse, model)
    add_command("refresh", _run_refresh, warehouse)
    flow_parser = add_command("flow", _run_flow, warehouse, topic, model)
    flow_parser.add_argument("--run-id", required=True)
    flow_parser.add_argument(
        "--incremental", action="store_true", help="merge instead of rebuilding"
    )
    add_command("show", _run_show, warehouse).add_argument("table")
    add_command("superseded", _run_superseded, warehouse).add_argument("table")

    queries = all_queries()
    query_parser = add_command("query", _run_query, sources, model)
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    query_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:30}{inspect.getdoc(query)}" for name, query in queries.items()
    )
    return parser
