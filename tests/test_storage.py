"""Tests for stored tables, the warehouse, scratch storage, stream replay and topics."""

from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shoptrail.schemas import MESSAGES, TableSpec
from shoptrail.sources import files, scratch, stored
from shoptrail.sources.replay import stream_table
from shoptrail.sources.tables import scan_table
from shoptrail.sources.topic import FolderTopic, KafkaTopic, messages_from_records
from shoptrail.sources.warehouse import Warehouse
from tests.support import (
    Event,
    assert_same_rows,
    at,
    make_events_df,
    make_df,
    collect_rows,
)

PAIRS_SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return stored.Table(spark, str(tmp_path), TableSpec(PAIRS_SCHEMA))


@pytest.fixture
def keyed(spark, tmp_path):
    return stored.KeyedTable(
        spark, str(tmp_path), TableSpec(PAIRS_SCHEMA, keys=("key",))
    )


def test_append_is_idempotent_per_load_id(spark, table):
    assert collect_rows(table.read()) == []
    table.append(make_df(spark, [("a", 1)], PAIRS_SCHEMA), "007")
    table.append(make_df(spark, [("b", 2)], PAIRS_SCHEMA), "007")
    table.append(make_df(spark, [("a", 1)], PAIRS_SCHEMA), "7")
    assert_same_rows(
        collect_rows(table.read_with_load_ids()), [("a", 1, "007"), ("a", 1, "7")]
    )


def test_append_adds_utc_write_timestamp(spark, warehouse):
    intent_table = warehouse.table("session_intent")
    before_write = datetime.now(timezone.utc)
    intent_table.append(
        make_df(
            spark, [("s", "browsing", "why", at(0), "u")] * 2, intent_table.spec.columns
        )
    )
    (classified_at,) = {
        ts for (ts,) in collect_rows(intent_table.read(), "classified_at")
    }
    assert (
        before_write
        <= classified_at.replace(tzinfo=timezone.utc)
        <= datetime.now(timezone.utc)
    )


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, table):
    uncommitted_path = f"{table.path}/version=1/mode=append/load=x"
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    make_df(spark, [("half", 0)], PAIRS_SCHEMA).write.options(
        **no_success_marker
    ).parquet(uncommitted_path)
    assert collect_rows(table.read()) == []
    table.append(make_df(spark, [("whole", 1)], PAIRS_SCHEMA), "x")
    assert collect_rows(table.read()) == [("whole", 1)]


def test_replace_preserves_existing_reader_snapshot(spark, table):
    table.append(make_df(spark, [("a", 1)], PAIRS_SCHEMA))
    snapshot_df = table.read()
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert table.superseded_loads() == table.loads()[:1]


def test_reader_sees_loads_committed_by_another_writer(spark, table):
    writer = stored.Table(spark, table.path, table.spec)
    writer.append(make_df(spark, [("a", 1)], PAIRS_SCHEMA))
    assert table.read().count() == 1
    Path(table.path, "version=2", "mode=append", "load=unfinished").mkdir(parents=True)
    writer.append(make_df(spark, [("b", 2)], PAIRS_SCHEMA))
    assert [load.version for load in table.loads()] == [1, 3]


@pytest.mark.parametrize("load_id", ["../up", "a=b", "", "*"])
def test_append_rejects_path_unsafe_load_ids(spark, table, load_id):
    with pytest.raises(ValueError, match="load id"):
        table.append(make_df(spark, [], PAIRS_SCHEMA), load_id)


def test_upsert_updates_inserts_and_deletes(spark, keyed):
    keyed.replace(
        make_df(spark, [("a", 1), ("b", 1), ("c", 1), (None, 1)], PAIRS_SCHEMA)
    )
    changes_df = make_df(
        spark, [("a", 2), ("b", -1), ("d", 2), (None, 2)], PAIRS_SCHEMA
    )
    keyed.upsert(changes_df, "first", delete_if=F.col("value") < 0)
    keyed.upsert(make_df(spark, [("d", 3)], PAIRS_SCHEMA), "second")

    assert dict(collect_rows(keyed.read())) == {"a": 2, "c": 1, "d": 3, None: 2}
    assert_same_rows(
        collect_rows(spark.sql(keyed.as_sql())), collect_rows(keyed.read())
    )
    assert_same_rows(
        collect_rows(keyed.read_after("first")),
        [
            ("a", 2, "updated"),
            ("c", 1, "unchanged"),
            ("d", 2, "inserted"),
            (None, 2, "updated"),
        ],
    )
    keys_df = make_df(spark, zip(["b", "c", "d", None]), "key string")
    assert dict(collect_rows(keyed.read_matching(keys_df))) == {"c": 1, "d": 3, None: 2}


def test_compaction_preserves_rows_and_load_idempotency(spark, keyed, monkeypatch):
    monkeypatch.setattr(stored, "COMPACTION_INTERVAL", 3)
    for n in range(4):
        keyed.upsert(
            make_df(spark, [("shared", n), (f"own-{n}", n)], PAIRS_SCHEMA), f"load-{n}"
        )
    keyed.upsert(make_df(spark, [("shared", 0)], PAIRS_SCHEMA), "load-0")

    assert [load.mode for load in keyed.current_loads()] == ["replace", "append"]
    assert dict(collect_rows(keyed.read())) == {
        "shared": 3,
        **{f"own-{n}": n for n in range(4)},
    }


@pytest.mark.parametrize("first", ["view", "table"])
@pytest.mark.parametrize("second", ["view", "table"])
def test_materialize_replaces_existing_table_or_view(spark, warehouse, first, second):
    warehouse.materialize(make_df(spark, [("a", 1)], PAIRS_SCHEMA), "pairs", first)
    warehouse.materialize(make_df(spark, [("b", 2)], PAIRS_SCHEMA), "pairs", second)
    assert (
        collect_rows(warehouse.read("pairs"))
        == collect_rows(spark.table("pairs"))
        == [("b", 2)]
    )


def test_column_names_do_not_collide_with_partition_directories(spark, warehouse):
    df = make_df(spark, [(7, "a", "b")], "version int, mode string, load string")
    assert collect_rows(warehouse.materialize(df, "clashing", "table")) == [
        (7, "a", "b")
    ]


def test_materialized_tables_persist_across_warehouse_instances(spark, warehouse):
    warehouse.materialize(make_df(spark, [("a", 1)], PAIRS_SCHEMA), "pairs", "table")
    assert collect_rows(Warehouse(spark, warehouse.root).read("pairs")) == [("a", 1)]
    with pytest.raises(KeyError, match="no table"):
        warehouse.read("other")


def test_materialized_tables_are_registered_in_catalog(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path / 'database'}'")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), database="shop")
    for value in (1, 2):
        warehouse.materialize(
            make_df(spark, [("a", value)], PAIRS_SCHEMA), "pairs", "table"
        )
        assert collect_rows(spark.newSession().table("shop.pairs")) == [("a", value)]


def test_import_sources_is_idempotent(spark, warehouse, awkward_dir):
    source_df = scan_table(spark, awkward_dir, "session_intent")
    for _ in range(2):
        warehouse.import_sources(awkward_dir, "session_intent")
    assert_same_rows(
        collect_rows(warehouse.read("session_intent"), *source_df.columns),
        collect_rows(source_df),
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = scratch.save(spark.range(2))
    with scratch.scope(spark):
        scoped_file = scratch.save(spark.range(3)).inputFiles()[0]
        assert files.glob(spark, scoped_file)
    assert not files.glob(spark, scoped_file)
    assert unscoped_df.count() == 2


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer(spark)
    first_df = checkpointer.save(spark.range(3))
    second_df = checkpointer.save(first_df.filter("id > 0"))
    assert not files.glob(spark, first_df.inputFiles()[0]) and second_df.count() == 2


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert scratch.get_scratch_root(configured_spark) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def batch_sizes(stream):
    sizes = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return sizes


def test_single_file_is_replayed_in_multiple_batches(spark, warehouse, data_dir):
    sizes = batch_sizes(stream_table(warehouse, data_dir, "shop_events"))
    assert len(sizes) >= 3
    assert sum(sizes) == scan_table(spark, data_dir, "shop_events").count()


def test_multi_file_directory_is_replayed_without_copying(
    spark, warehouse, sample_dir, tmp_path
):
    events_df = scan_table(spark, sample_dir, "shop_events")
    events_df.repartition(6).write.parquet(str(tmp_path / "shop_events.parquet"))
    sizes = batch_sizes(stream_table(warehouse, str(tmp_path), "shop_events"))
    assert (len(sizes), sum(sizes)) == (3, events_df.count())
    assert not Path(warehouse.root).exists()


def test_replay_splits_single_file_directory_and_picks_up_new_files(
    spark, warehouse, tmp_path
):
    events_df = make_events_df(
        spark, [Event(event_id=str(n)) for n in range(900)]
    ).coalesce(1)
    for expected_rows in (900, 1800):
        events_df.write.mode("append").parquet(str(tmp_path / "shop_events.parquet"))
        sizes = batch_sizes(stream_table(warehouse, str(tmp_path), "shop_events"))
        assert len(sizes) >= 3 and sum(sizes) == expected_rows


def test_replay_respects_max_batch_bytes(spark, warehouse, sample_dir):
    max_bytes = files.size_in_bytes(spark, f"{sample_dir}/shop_events.parquet") // 8
    sizes = batch_sizes(
        stream_table(warehouse, sample_dir, "shop_events", max_batch_bytes=max_bytes)
    )
    assert sum(sizes) == scan_table(spark, sample_dir, "shop_events").count()
    assert max(sizes) <= sum(sizes) / 7


def test_folder_topic_assigns_unique_offsets_per_partition(spark, tmp_path):
    topic = FolderTopic(str(Path(tmp_path, "topic")))
    for _ in range(2):
        topic.send(
            spark.range(10, numPartitions=3).select(F.lit(b"{}").alias("payload"))
        )
    assert (
        len(set(collect_rows(topic.read(spark), "topic_partition", "topic_offset")))
        == 20
    )


def test_kafka_options():
    topic = KafkaTopic(
        "broker.invalid:9092", "events", options={"kafka.client.id": "loader"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "loader",
    }
    assert topic.write_options() == common_options | {"topic": "events"}
    expected = common_options | {"subscribe": "events", "startingOffsets": "earliest"}
    assert topic.read_options().items() >= expected.items()


def test_kafka_records_map_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT 2 AS partition, 9L AS offset, X'7B7D' AS value,"
        " TIMESTAMP '2025-03-03 12:00:00Z' AS timestamp"
    )
    messages_df = messages_from_records(records_df)
    assert messages_df.dtypes == make_df(spark, [], MESSAGES).dtypes
    assert collect_rows(messages_df) == [(2, 9, b"{}", at(0))]
