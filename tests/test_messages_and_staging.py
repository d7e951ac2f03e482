"""Tests for message decoding, staging and encoding. All malformed payloads are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoptrail.functions.documents import has_key, json_string
from shoptrail.operators import checks, messages, staging
from shoptrail.queries import ingestion
from shoptrail.schemas import EVENT_FIELDS, MESSAGE_KEYS
from tests.support import (
    Event,
    assert_same_rows,
    at,
    connect_duckdb,
    make_events_df,
    make_messages_df,
    make_raw_df,
    collect_rows,
)

UNREADABLE = object()


def parse_strict_json(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return UNREADABLE


def test_decode_assigns_rejection_reasons(spark):
    expected_reasons = {
        None: "empty",
        b"": "empty",
        b'{"a": "\xff"}': "not_utf8",
        b"\xed\xa0\x80": "not_utf8",
        b" ": "not_json",
        b"{'a': 1}": "not_json",
        b'{"a": 1': "not_json",
        b'{"a": 1,}': "not_json",
        b'{"a": NaN}': "not_json",
        b'{"a": 01}': "not_json",
        b'{"a": "\t"}': "not_json",
        b'{"a": "\\q"}': "not_json",
        b"{} x": "not_json",
        b"{},{}": "not_json",
        b"{}]}": "not_json",
        b'{}],"x":[{}': "not_json",
        b"1,2": "not_json",
        b"\xef\xbb\xbf{}": "not_json",
        b' \r\n{"a": 1, "a": 2}\t': None,
        b'[{"a": 1, "a": 2}]': None,
        b"null": None,
        b'""': None,
        b"-1.5e3": None,
    }
    decoded_df = messages.decode_events(make_messages_df(spark, expected_reasons))
    assert dict(collect_rows(decoded_df, "payload", "reason")) == expected_reasons


def test_decoding_fuzzed_json_matches_python_parser(spark):
    rng = random.Random(0)
    valid_json = (
        '{"event_id": "12", "x": [1.5, {"y": "a\\n\\u00e9"}, true], "event_type": null}'
    )
    payloads = []
    for _ in range(5000):
        chars = list(valid_json)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 2)] = rng.choice(
                ["", *"{}[]\",:\\ 01e.-'"]
            )
        payloads.append("".join(chars).encode())

    decoded_df = messages.decode_events(make_messages_df(spark, payloads))
    result = decoded_df.select(
        "payload", "reason", has_key("event_type"), json_string("event_id")
    )
    for payload, reason, has_type, event_id in collect_rows(result):
        value = parse_strict_json(payload)
        fields = value if isinstance(value, dict) else {}
        expected_id = (
            fields.get("event_id") if isinstance(fields.get("event_id"), str) else None
        )
        assert (reason is None, has_type, event_id) == (
            value is not UNREADABLE,
            "event_type" in fields,
            expected_id,
        ), payload


@pytest.mark.parametrize(
    "key, column, conversions",
    [
        (
            "price",
            "price",
            {
                "12": 12.0,
                "1.25e2": 125.0,
                "1e-7": 1e-7,
                "12345678.5": 12345678.5,
                '"-12.50"': -12.5,
                **dict.fromkeys(
                    ['"1e2"', '"NaN"', '" 5"', '"5d"', '"5\\n"', '"€5"', '""', "true"]
                ),
            },
        ),
        (
            "timestamp",
            "event_timestamp",
            {
                '"2025-03-09T02:30:00.1234567"': datetime(2025, 3, 9, 2, 30, 0, 123456),
                '"2025-03-09 02:30:00.5Z"': datetime(2025, 3, 9, 2, 30, 0, 500000),
                '"2025-03-09T02:30-08:00"': datetime(2025, 3, 9, 2, 30),
                '"2025-03-09"': datetime(2025, 3, 9),
                '"2025-03-04T05"': datetime(2025, 3, 4, 5),
                '"2025-03-04T05:06:07,123"': datetime(2025, 3, 4, 5, 6, 7, 123000),
                '"2025-03-04T05:06:07 UTC"': datetime(2025, 3, 4, 5, 6, 7),
                '"2025-03-04T05:06:07+01:00:00"': datetime(2025, 3, 4, 5, 6, 7),
                '"2025-03-04T05:06:07+01:00[Europe/Paris]"': datetime(
                    2025, 3, 4, 5, 6, 7
                ),
                '"2025-03-04 05:06:07 PM"': None,
                **dict.fromkeys(
                    ['"2025-02-30"', '"2025-03-09T25:00:00"', '"2025"', '"now"', "17"]
                ),
            },
        ),
        (
            "user_id",
            "user_id",
            {
                '" a\\u00e9\\"b "': ' aé"b ',
                "1099511627779": "1099511627779",
                "1.0": "1.0",
                "12345678901234567890.5": "12345678901234567890.5",
                "1.00000000000000000001": "1.00000000000000000001",
                "1e999": "1e999",
                '"1.50"': "1.50",
                '{"z": [1, 2], "a": null}': '{"z":[1,2],"a":null}',
                '"first", "user_id": null': None,
            },
        ),
    ],
)
def test_staging_type_conversions(spark, key, column, conversions):
    raw_df = make_raw_df(
        spark, [f'{{"event_type": "view", "{key}": {text}}}' for text in conversions]
    )
    staged_rows = collect_rows(staging.stg_events(raw_df).orderBy("loaded_at"), column)
    assert (
        dict(zip(conversions, (value for (value,) in staged_rows), strict=True))
        == conversions
    )


def test_only_objects_with_an_event_type_are_staged(spark):
    raw_df = make_raw_df(
        spark,
        [
            '{"event_type": null}',
            '{"Event_Type": "view"}',
            '{"a": {"event_type": 1}}',
            "[]",
            "{",
        ],
    )
    assert collect_rows(staging.stg_events(raw_df), "event_type", "loaded_at") == [
        (None, at(0))
    ]
    assert staging.flatten_events(raw_df).count() == 5


def test_staging_does_not_truncate_long_strings(spark):
    length = 21_000_000
    product_name = F.repeat(F.lit("x"), F.col("id").cast("int"))
    event_json = F.format_string(
        '{"event_type": null, "product_name": "%s"}', product_name
    )
    raw_df = (
        spark.range(length, length + 1)
        .select(event_json, "id")
        .toDF("event_data", "loaded_at")
    )
    assert collect_rows(
        staging.stg_events(raw_df).select(F.length("product_name"))
    ) == [(length,)]


@pytest.mark.parametrize(
    "extra",
    [
        f'"x": {"[" * 20_000}{"]" * 20_000}',
        f'"x": {"7" * 1200}',
        f'"{"k" * 60_000}": 1',
    ],
    ids=["deep", "long number", "long key"],
)
def test_documents_exceeding_parser_limits_are_not_dropped(spark, extra):
    event = f'{{"event_type": null, {extra}, "event_id": "12", "price": 1e3}}'
    staged_df = staging.stg_events(make_raw_df(spark, [event]))
    assert collect_rows(staged_df, "event_id", "event_type", "price") == [
        ("12", None, 1000.0)
    ]
    documents = [event, f"[{event}]", f'{{"a": 1, "a": 2, {extra}}}', event + "]"]
    decoded_df = messages.decode_events(
        make_messages_df(spark, [doc.encode() for doc in documents])
    )
    loaded_rows = collect_rows(
        decoded_df.select("reason", json_string("event_id"), messages.raw_text())
    )
    assert [row[:2] for row in loaded_rows] == [
        (None, "12"),
        *[(None, None)] * 2,
        ("not_json", None),
    ]
    assert [row[2] == doc for row, doc in zip(loaded_rows, documents)] == [True] * 4


def test_preserves_numbers_beyond_double_range_or_precision(spark):
    payload = '{"a":1,"a":1e999}'
    decoded_df = messages.decode_events(make_messages_df(spark, [payload.encode()]))
    assert collect_rows(decoded_df.select(messages.raw_text())) == [(payload,)]
    raw_df = make_raw_df(
        spark, [f'{{"event_id": 12345678901234567890.{n}}}' for n in (5, 6)]
    )
    assert collect_rows(checks.check_duplicate_events(raw_df), "violations") == [(0,)]


def test_strict_staging_error_includes_invalid_value(spark):
    valid_df = make_raw_df(
        spark, ['{"event_type": "view", "price": null}', '{"price": "n/a"}']
    )
    assert staging.stg_events(valid_df, strict=True).count() == 1
    invalid_df = make_raw_df(spark, ['{"event_type": "view", "price": "n/a"}'])
    with pytest.raises(PySparkException, match="Cannot convert price: n/a"):
        staging.stg_events(invalid_df, strict=True).collect()


def test_dedup_keeps_earliest_delivery_and_flags_conflicts(spark):
    events = [
        Event("same", loaded_at=at(2)),
        Event("same", loaded_at=at(1)),
        Event("clash", user_id=None, loaded_at=at(1)),
        Event("clash", user_id="z", loaded_at=at(1)),
        Event(None, loaded_at=at(3)),
        Event(None, loaded_at=at(3)),
    ]
    deduplicated_df = staging.dedup_events(make_events_df(spark, events))
    assert_same_rows(
        collect_rows(
            deduplicated_df, "event_id", "user_id", "loaded_at", "copies", "conflicting"
        ),
        [("same", "u", at(1), 2, False), ("clash", "z", at(1), 2, True)]
        + [(None, "u", at(3), 1, False)] * 2,
    )


def test_non_finite_prices_are_encoded_as_null(spark):
    events = [Event(price=float(price)) for price in ("nan", "inf", "-inf")]
    payloads = collect_rows(messages.encode_events(make_events_df(spark, events)))
    assert [parse_strict_json(payload)["price"] for (payload,) in payloads] == [
        None
    ] * 3


def test_published_messages_round_trip_to_source_events(spark, data_dir):
    published_rows = collect_rows(ingestion.publish_events(spark, data_dir))
    for *values, message in published_rows:
        assert "\n" not in message
        assert list(json.loads(message).items()) == list(zip(MESSAGE_KEYS, values))
    source_rows = (
        connect_duckdb(data_dir)
        .sql(f"SELECT {', '.join(EVENT_FIELDS)} FROM shop_events")
        .fetchall()
    )
    expected = [
        (*fields, timestamp and timestamp.isoformat())
        for *fields, timestamp in source_rows
    ]
    assert_same_rows([row[:-1] for row in published_rows], expected)


def test_raw_table_preserves_json_value_of_every_valid_message(spark, data_dir):
    source = connect_duckdb(data_dir).sql(
        "SELECT topic_partition, topic_offset, payload FROM topic_messages"
    )
    parsed = {
        (partition, offset): parse_strict_json(payload)
        for partition, offset, payload in source.fetchall()
    }
    loaded_rows = collect_rows(ingestion.ingest_raw_events(spark, data_dir))
    assert sorted(row[:2] for row in loaded_rows) == sorted(
        position for position, value in parsed.items() if value is not UNREADABLE
    )
    for partition, offset, event_id, raw_json in loaded_rows:
        value = parsed[partition, offset]
        assert json.loads(raw_json) == value
        source_id = value.get("event_id") if isinstance(value, dict) else None
        assert event_id == (source_id if isinstance(source_id, str) else None)
        if isinstance(value, dict):
            assert len(json.loads(raw_json, object_pairs_hook=list)) == len(value)
