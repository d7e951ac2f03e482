"""Small source tables covering edge cases: nulls, duplicates, ties and boundary values.

All data is synthetic, including the malformed messages and model replies.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from shoptrail.operators.anomalies import DETAIL_TEMPLATES
from shoptrail.operators.intents import INTENTS
from shoptrail.schemas import MESSAGE_KEYS
from tests.support import Event

# 30 minutes before the New York DST transition from 02:00 to 03:00.
_BASE_TIME = datetime(2025, 3, 9, 1, 30)
_COARSE_OFFSETS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 0.5, 1, 24, 168, 336, 672)
]
_FINE_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 1e-6, 0.9, 2.1, 3, 299, 300, 1800)
]

# The last two sort differently by code point than by UTF-16 code unit.
_NAMES = [
    "Lamp",
    "lamp",
    " Lamp",
    'Say "hi"\\\n%s',
    "Café",
    "Cafe\u0301",
    "",
    "～",
    "🌿",
]
_USERS = [*(f"user-{n}" for n in range(24)), "", "Bot", None]
_PRODUCTS = [*(f"p{n}" for n in range(11)), "", None]
_TYPES = [
    *["view"] * 6,
    *["add_to_cart", "purchase"] * 3,
    "View",
    "purchase ",
    "",
    None,
]
_PRICES = [10.0, 10.0, 19.99, 0.0, -5.25, 1999.0, None]
_LABELS = [*INTENTS, *INTENTS, "unclassified", "unclassified", " browsing", "", None]

_EDGE_CASE_DOCUMENTS = [
    '{"probe": "still there"}',
    '{"event_type": null, "session_id": null, "event_id": null}',
    '{"Event_Type": "view", "device": {"event_type": "view", "session_id": "inner"}}',
    '{"event_type": "view", "event_type": "purchase", "price": 1, "price": "2.50"}',
    '{"event_type": "view", "event_id": 7, "user_id": 12, "session_id": true, "price": 1e2}',
    '{"event_type": "view", "event_id": "7", "price": "1e2", "timestamp": "2025-02-30T10:00:00"}',
    '{"event_type": "view", "product_name": {"z": [1, null], "a": "b"}, "price": {"amount": 1}}',
    '{"event_type": "purchase", "price": "12,50", "timestamp": "2025-03-09 02:30:00+05:30"}',
    ' {"event_type": "purchase", "price": "", "timestamp": "2025-03-09", "": false}\n',
    '{"event_type": "view", "price": true, "timestamp": 1741485600}',
    '[{"event_type": "view", "event_id": "e1"}]',
    '"ping"',
    "null",
    "{}",
]
_MALFORMED_JSON = [
    '{"event_type": "view", "event_id": "e1"',
    '{"event_type": "view", "event_id": "e1"} and more',
    '{"event_type": "view"}{"event_type": "view"}',
    "{'event_type': 'view'}",
    "gateway timeout",
    " ",
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    raw_docs = (
        [_event_to_json(event) for event in _generate_events(rng, 30)]
        + _EDGE_CASE_DOCUMENTS
        + _MALFORMED_JSON
    )
    topic_docs = (
        [_event_to_json(event) for event in _generate_events(rng, 30)]
        + _EDGE_CASE_DOCUMENTS
        + _MALFORMED_JSON
    )
    payloads = [
        *(text.encode() for text in topic_docs),
        None,
        b'{"event_type": "\xff"}',
    ]
    checks = [
        (name, rng.choice(["PASS", "FAIL", "FAIL"])) for name in "ab" for _ in range(40)
    ]
    return {
        "shop_events": _generate_events(rng, 120),
        "raw_events": _add_duplicates(
            rng, [(text, _random_timestamp(rng)) for text in raw_docs * 2]
        ),
        "topic_messages": [
            (index % 3, index // 3, payload, _random_timestamp(rng))
            for index, payload in enumerate(_add_duplicates(rng, payloads))
        ],
        "session_intent": _add_duplicates(rng, [_label(rng) for _ in range(90)]),
        "model_replies": [
            (n, _random_session_id(rng), _random_reply(rng), _random_timestamp(rng))
            for n in range(90)
        ],
        "session_anomalies": _add_duplicates(
            rng, [_random_anomaly_row(rng) for _ in range(12)]
        ),
        "data_quality_log": _add_duplicates(
            rng, [(*check, "", None, _random_timestamp(rng)) for check in checks]
        ),
        "product_catalog": [
            (product, rng.choice(_NAMES), 19.99) for product in _PRODUCTS[:8]
        ],
    }


def _generate_events(rng: random.Random, num_visits: int) -> list[Event]:
    events = []
    for _ in range(num_visits):
        user = "Bot" if rng.random() < 0.3 else rng.choice(_USERS)
        session = _random_session_id(rng)
        start = _BASE_TIME + rng.choice(_COARSE_OFFSETS)
        products = rng.sample(_PRODUCTS, rng.choice([1, 1, 2, 6]))
        for _ in range(rng.choice([1, 1, 2, 4, 12])):
            event_time = rng.choice(
                [start + rng.choice(_FINE_OFFSETS)] * 10
                + [_random_timestamp(rng), None]
            )
            events.append(
                Event(
                    rng.choice([f"e{rng.randrange(900)}"] * 20 + [None]),
                    user,
                    session,
                    rng.choice(_TYPES),
                    rng.choice(products),
                    rng.choice([*_NAMES, None]),
                    rng.choice(_PRICES),
                    event_time,
                    _random_timestamp(rng),
                )
            )
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    events.append(Event(event_timestamp=pre_epoch_time, loaded_at=_BASE_TIME))
    for n in range(3):
        events.append(Event(None, "buyer", f"b{n}", "purchase", loaded_at=_BASE_TIME))
    return _add_duplicates(rng, events)


def _event_to_json(event: Event) -> str:
    iso_timestamp = event.event_timestamp and event.event_timestamp.isoformat()
    return json.dumps(
        dict(zip(MESSAGE_KEYS, event._replace(event_timestamp=iso_timestamp)))
    )


def _label(rng: random.Random) -> tuple:
    return (
        _random_session_id(rng),
        rng.choice(_LABELS),
        rng.choice(["a", "b", None]),
        _random_timestamp(rng),
    )


def _random_reply(rng: random.Random) -> str | None:
    valid_json = json.dumps(
        {"intent": rng.choice(_LABELS), "reasoning": rng.choice(["r", None, [1]])}
    )
    invalid_replies = [
        f"```json\n{valid_json}\n```",
        f"{valid_json} Done.",
        f"[{valid_json}]",
        '{"intent": "x"}',
        "🌿" * 150,
    ]
    return rng.choice(
        [
            valid_json,
            valid_json,
            f"\u00a0\n{valid_json}\t\u3000",
            rng.choice([*invalid_replies, None]),
        ]
    )


def _random_anomaly_row(rng: random.Random) -> tuple:
    session = rng.choice([_random_session_id(rng), None])
    user = rng.choice([*_USERS[:3], "gone", None])
    return (
        session,
        user,
        rng.choice(list(DETAIL_TEMPLATES)),
        rng.choice("ab"),
        _BASE_TIME + rng.choice(_COARSE_OFFSETS),
    )


def _random_session_id(rng: random.Random) -> str | None:
    return rng.choice([f"session-{rng.randrange(130)}"] * 15 + ["", None])


def _random_timestamp(rng: random.Random) -> datetime:
    return _BASE_TIME + rng.choice(_COARSE_OFFSETS) + rng.choice(_FINE_OFFSETS)


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows
