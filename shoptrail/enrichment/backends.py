"""Model backends that generate responses to prompts on the executors."""

from __future__ import annotations

import json
import os
import re
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol
from urllib import error, request

from shoptrail.operators import anomalies, checks
from shoptrail.operators.intents import (
    ABANDONED_CART,
    BROWSING,
    COMPARISON_SHOPPING,
    READY_TO_BUY,
)


class ModelBackend(Protocol):
    """Interface for prompt completion. Implementations must be picklable.

    ``tasks`` is the number of Spark tasks that call it concurrently, or None to let Spark decide.
    """

    tasks: int | None

    def complete(self, prompts: Sequence[str]) -> list[str | None]:
        """Return one response per prompt, in order, with None where the model returned nothing."""


@dataclass(frozen=True)
class ChatBackend:
    """Backend that calls a chat-completions endpoint, which most model servers provide.

    At most ``tasks * threads`` requests run concurrently. If ``api_key_variable`` is set, each
    executor reads the API key from that environment variable, keeping it out of query plans and
    logs. A response without message content yields None. An endpoint that is still unreachable
    after retries fails the job instead of filling the log with failed labels.
    """

    url: str
    model: str
    tasks: int | None = 4
    threads: int = 4
    timeout_seconds: float = 120
    attempts: int = 4
    first_pause_seconds: float = 1
    api_key_variable: str | None = None

    def complete(self, prompts: Sequence[str]) -> list[str | None]:
        """Send each prompt as a separate single-turn chat request."""
        with ThreadPoolExecutor(self.threads) as pool:
            return list(pool.map(self._ask_with_retries, prompts))

    def _ask_with_retries(self, prompt: str) -> str | None:
        for attempt in range(self.attempts - 1):
            try:
                return self._ask(prompt)
            except OSError as exc:
                if not _is_transient(exc):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._ask(prompt)

    def _ask(self, prompt: str) -> str | None:
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
            "temperature": 0,
        }
        http_request = request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.api_key_variable is not None:
            api_key = os.environ[self.api_key_variable]
            http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with request.urlopen(http_request, timeout=self.timeout_seconds) as response:
            return _parse_chat_response(response.read())


def _parse_chat_response(body: bytes) -> str | None:
    try:
        content = json.loads(body)["choices"][0]["message"]["content"]
    except (ValueError, LookupError, TypeError):
        return None
    return (
        content.encode(errors="replace").decode() if isinstance(content, str) else None
    )


def _is_transient(exc: OSError) -> bool:
    if not isinstance(exc, error.HTTPError):
        return True
    is_timeout_or_throttled = exc.code in (
        HTTPStatus.REQUEST_TIMEOUT,
        HTTPStatus.TOO_MANY_REQUESTS,
    )
    return is_timeout_or_throttled or exc.code >= HTTPStatus.INTERNAL_SERVER_ERROR


# These fields precede any producer-controlled text in the prompts, such as a product name,
# so the first match cannot be spoofed.
_SESSION_PATTERN = re.compile(
    r"Length of the visit: (?:(?P<seconds>-?\d+)|None) seconds\n"
    r"Put something in the cart: (?:(?P<carted>Yes)|No)\n"
    r"Bought a product: (?:(?P<bought>Yes)|No .*\nLooked at a product: (?P<viewed>Yes)?)"
)
_FINDING_PATTERN = re.compile(r"Finding: (?P<finding>.*)\nEvidence: (?P<evidence>.*)")

_LIKELY_CAUSES = {
    anomalies.FAST_PURCHASE: "a script, since no person checks out that fast",
    anomalies.HIGH_ACTIVITY: "a crawler or an account that many people share",
    anomalies.PERFECT_CONVERSION: "an automated buyer or the testing of stolen cards",
    checks.NULL_CRITICAL_FIELDS.name: "a part of the shop that sends incomplete events",
    checks.DUPLICATE_EVENTS.name: "events being sent again after a lost connection",
    checks.NEGATIVE_DURATION.name: "a fault in how visit times are recorded",
    checks.UNCLASSIFIED_INTENTS.name: "the model answering in a form that cannot be read",
}


@dataclass(frozen=True)
class RuleBasedBackend:
    """Backend that answers the same prompts with fixed rules, for use without a model server."""

    tasks: int | None = None
    engaged_seconds: int = 300

    def complete(self, prompts: Sequence[str]) -> list[str | None]:
        """Return a rule-based session label or a finding's likely cause for each prompt."""
        return [self._answer(prompt) for prompt in prompts]

    def _answer(self, prompt: str) -> str | None:
        if session_match := _SESSION_PATTERN.search(prompt):
            intent, reasoning = self._label(session_match)
            return json.dumps({"intent": intent, "reasoning": reasoning})
        if finding_match := _FINDING_PATTERN.search(prompt):
            cause = _LIKELY_CAUSES.get(
                finding_match["finding"], "something worth a closer look"
            )
            return f"{finding_match['evidence']}, which points to {cause}."
        return None

    def _label(self, session_match: re.Match[str]) -> tuple[str, str]:
        duration_seconds = int(session_match["seconds"] or 0)
        if session_match["bought"]:
            return READY_TO_BUY, "The visitor completed a purchase."
        if session_match["carted"] and duration_seconds >= self.engaged_seconds:
            return READY_TO_BUY, "The visitor filled the cart during a long visit."
        if session_match["carted"]:
            return (
                ABANDONED_CART,
                "The visitor filled the cart and left without paying.",
            )
        if session_match["viewed"] and 0 < duration_seconds < self.engaged_seconds:
            return COMPARISON_SHOPPING, "The visitor looked briefly and chose nothing."
        return BROWSING, "The visitor looked around without touching the cart."
