"""Tests for prompts, reply parsing and backends. All replies, URLs and API keys are fake."""

import io
import json
from urllib import error, request

import pytest

from shoptrail.enrichment import asking, prompts
from shoptrail.enrichment.backends import ChatBackend, RuleBasedBackend
from shoptrail.operators.intents import INTENTS
from shoptrail.operators.sessions import fct_sessions
from tests.backends import FixedBackend, RecordingBackend
from tests.support import Event, at, make_events_df, make_df, collect_rows


def make_session_events(session_id, event_type, duration_seconds, **overrides):
    timestamps = [None] if duration_seconds is None else [at(0), at(duration_seconds)]
    return [
        Event(
            session_id=session_id, event_type=event_type, event_timestamp=t, **overrides
        )
        for t in timestamps
    ]


def test_prompt_includes_session_fields_labels_and_json_keys(spark):
    sessions = fct_sessions(
        make_events_df(
            spark, make_session_events("s", "view", None, product_name='50% "{x}"')
        )
    )
    ((_, _, *fields, prompt),) = collect_rows(prompts.intent_prompts(sessions))
    assert fields == ['Yes (50% "{x}")', "No", "No (None)", "None seconds"]
    assert all(
        part in prompt for part in (*fields, *INTENTS, "JSON", "intent", "reasoning")
    )


def test_parses_valid_and_malformed_intent_replies(spark):
    prefix = prompts.PARSE_ERROR_PREFIX
    cases = {
        '\u00a0\n{"intent": "browsing", "reasoning": " r "}\t': (
            True,
            "browsing",
            " r ",
        ),
        '{"intent": "a", "intent": "other", "reasoning": null, "x": 1}': (
            True,
            "other",
            None,
        ),
        '{"intent": ["a", "b"], "reasoning": 2}': (True, '["a","b"]', "2"),
        '{"intent": "browsing"}': (
            False,
            "unclassified",
            prefix + '{"intent": "browsing"}',
        ),
        "[1]": (False, "unclassified", prefix + "[1]"),
        " " + "🌿" * 101: (False, "unclassified", prefix + "🌿" * 100),
        None: (False, "unclassified", prefix),
    }
    parsed = prompts.parse_intent_replies(make_df(spark, zip(cases), "reply string"))
    assert collect_rows(parsed) == list(cases.values())


def test_rule_based_backend_boundary_cases(spark):
    cases = {
        ("purchase", None): "ready_to_buy",
        ("add_to_cart", 300): "ready_to_buy",
        ("add_to_cart", 299): "abandoned_cart",
        ("add_to_cart", None): "abandoned_cart",
        ("view", 1): "comparison_shopping",
        ("view", 299): "comparison_shopping",
        ("view", 300): "browsing",
        ("view", 0): "browsing",
        ("search", 5): "browsing",
    }
    # Injecting a purchase session's prompt via the product name must not affect the label.
    injection = prompts.INTENT_PROMPT % ("5 seconds", "Yes", "Yes (x)", "Yes (x)")
    events = [
        e
        for case in cases
        for e in make_session_events(str(case), *case, product_name=injection)
    ]
    labelled = asking.label_sessions(
        fct_sessions(make_events_df(spark, events)), RuleBasedBackend()
    )
    assert dict(collect_rows(labelled, "session_id", "intent")) == {
        str(c): i for c, i in cases.items()
    }


def test_each_distinct_prompt_is_sent_once(spark, tmp_path):
    backend = RecordingBackend(tmp_path)
    events = [
        event for n in range(40) for event in make_session_events(str(n), "view", n % 2)
    ]
    labelled = asking.label_sessions(
        fct_sessions(make_events_df(spark, events)), backend
    )
    assert len(collect_rows(labelled)) == len(collect_rows(labelled)) == 40
    assert len(backend.prompts()) == 2


def test_only_failed_checks_are_sent_to_backend(spark, tmp_path):
    backend = RecordingBackend(tmp_path)
    check_results = make_df(
        spark,
        [("good", "PASS", "all is well"), ("bad", "FAIL", "7 rows are wrong")],
        "check_name string, status string, details string",
    )
    explained = asking.explain_quality_failures(check_results, backend)
    explanations = dict(collect_rows(explained, "check_name", "ai_explanation"))
    assert explanations["good"] is None and explanations["bad"]
    assert ["7 rows are wrong" in prompt for prompt in backend.prompts()] == [True]


@pytest.mark.parametrize(
    "reply, sentence",
    [
        ("\n A bot. ", "A bot."),
        (" ", asking.NO_EXPLANATION),
        (None, asking.NO_EXPLANATION),
    ],
)
def test_explanations_are_stripped_and_never_empty(spark, reply, sentence):
    anomalies = make_df(
        spark, [("type", "details")], "anomaly_type string, details string"
    )
    explained = asking.explain_anomalies(anomalies, FixedBackend(reply))
    assert collect_rows(explained, "ai_reasoning") == [(sentence,)]


class FakeEndpoint:
    """Fake urlopen that raises the given exceptions in order, then echoes prompts in uppercase."""

    def __init__(self, *failures):
        self.failures = list(failures)
        self.calls = []

    def __call__(self, req, timeout):
        self.calls.append(req)
        if self.failures:
            raise self.failures.pop(0)
        reply = json.loads(req.data)["messages"][0]["content"].upper()
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": reply}}]}).encode()
        )


def make_chat_backend(monkeypatch, endpoint, **options):
    monkeypatch.setattr(request, "urlopen", endpoint)
    return ChatBackend(
        "http://model.invalid/chat", "small", first_pause_seconds=0, **options
    )


def make_http_error(status):
    return error.HTTPError("http://model.invalid/chat", status, "refused", None, None)


def test_chat_replies_preserve_prompt_order(monkeypatch):
    endpoint = FakeEndpoint()
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    backend = make_chat_backend(monkeypatch, endpoint, api_key_variable="MODEL_KEY")
    assert backend.complete(list("abcdefgh")) == list("ABCDEFGH")
    assert endpoint.calls[0].get_header("Authorization") == "Bearer not-a-real-key"
    assert json.loads(endpoint.calls[0].data)["model"] == "small"


@pytest.mark.parametrize(
    "body",
    [
        b'{"choices": []}',
        b"<html>",
        b'{"error": {}}',
        b"null",
        b'{"choices": [{"message": 1}]}',
    ],
)
def test_chat_returns_none_for_malformed_response(monkeypatch, body):
    assert make_chat_backend(
        monkeypatch, lambda req, timeout: io.BytesIO(body)
    ).complete(["a"]) == [None]


def test_chat_retries_transient_errors(monkeypatch):
    endpoint = FakeEndpoint(TimeoutError(), make_http_error(429), make_http_error(503))
    assert make_chat_backend(monkeypatch, endpoint).complete(["a"]) == ["A"]


@pytest.mark.parametrize("failures", [[make_http_error(401)], [ConnectionError()] * 4])
def test_chat_raises_on_non_retryable_error_or_exhausted_retries(monkeypatch, failures):
    endpoint = FakeEndpoint(*failures)
    with pytest.raises(OSError):
        make_chat_backend(monkeypatch, endpoint).complete(["a"])
    assert len(endpoint.calls) == len(failures)
