"""End-to-end CLI tests, from replaying historical events to refreshing the dashboard."""

import pytest

from shoptrail.cli import main
from shoptrail.queries import dashboard_sql, live_sql, marts_sql
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_published_events_produce_expected_marts(
    run, warehouse, awkward_dir, tmp_path, capsys
):
    warehouse_args = ("--warehouse", warehouse.root)
    topic_args = ("--topic", tmp_path / "topic")
    assert run("publish", "--data-dir", awkward_dir, *topic_args) == 0
    run("stream", "raw_events", *warehouse_args, *topic_args)
    run("stream", "user_bursts", *warehouse_args, *topic_args)
    run("build", *warehouse_args)
    assert_matches_sql(warehouse.read("fct_users"), awkward_dir, marts_sql.FCT_USERS)
    assert_matches_sql(warehouse.read("user_bursts"), awkward_dir, live_sql.USER_BURSTS)

    assert run("test", *warehouse_args) == 1
    run("import", "session_anomalies", "--data-dir", awkward_dir, *warehouse_args)
    run("classify", "--limit", 5, "--stand-in", *warehouse_args)
    run("detect", "--only-new", "--stand-in", *warehouse_args)
    run("relabel", "--stand-in", *warehouse_args)
    run("update", *warehouse_args)
    run("check", "--stand-in", *warehouse_args)
    run("refresh", *warehouse_args)
    run(
        "flow",
        "--run-id",
        "night",
        "--incremental",
        "--stand-in",
        *warehouse_args,
        *topic_args
    )
    assert warehouse.read("data_quality_log").count() == 8
    assert_matches_sql(
        warehouse.read("kpi_summary"), awkward_dir, dashboard_sql.KPI_SUMMARY
    )

    capsys.readouterr()
    run("show", "conversion_funnel", *warehouse_args)
    assert "Added to Cart" in capsys.readouterr().out


def test_query_command_writes_parquet_output(spark, run, awkward_dir, tmp_path):
    run(
        "query",
        "kpi_summary",
        "--data-dir",
        awkward_dir,
        "--output",
        tmp_path / "result",
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result, awkward_dir, dashboard_sql.KPI_SUMMARY)


def test_rule_based_backend_requires_explicit_flag(run, warehouse):
    with pytest.raises(SystemExit, match="--stand-in"):
        run("classify", "--warehouse", warehouse.root)
