"""Synthetic labelled findings for bootstrapping the secret scanner without your own labels.

All values come from a seeded random generator and mimic real formats. None is a working
credential.
"""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.expressions import create_literal_df
from shoptrail.llm.secret_features import DICTIONARY, KEY_PREFIXES

FINDING_COLUMNS = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits
_BASE64 = _ALPHANUMERIC + "+/"
_CREDENTIAL_NAMES = (
    "password",
    "db_passwd",
    "token",
    "auth_token",
    "api_key",
    "client_secret",
)
_HARMLESS_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "etag",
    "request_id",
    "uuid",
    "public_key",
)
_ASSIGNMENTS = ("=", " = ", ": ", '="', ' = "', "': '")
_PRODUCTION_PATHS = ("", "crawl", "forum", "src/main.py", ".env", "deploy/config.yml")
_NON_PRODUCTION_PATHS = (
    "tests/test_login.py",
    "docs/readme.md",
    "examples/settings.py",
)


def starter_findings(
    spark: SparkSession, per_kind: int = 150, seed: int = 0
) -> DataFrame:
    """Generate ``per_kind`` findings for each of about twenty secret and false-positive types."""
    generator = _FindingGenerator(seed)
    rows = [finding for _ in range(per_kind) for finding in generator.one_of_each()]
    return create_literal_df(spark, rows, FINDING_COLUMNS)


class _FindingGenerator(random.Random):
    """Random generator of synthetic findings."""

    def one_of_each(self) -> Iterator[dict]:
        for is_secret, findings in (
            (True, self._secrets()),
            (False, self._false_alarms()),
        ):
            for value, prefix, *paths in findings:
                yield {
                    "value": value,
                    "before": f"{self._prose()} {prefix}",
                    "after": f" {self._prose()}",
                    "path": self.choice(
                        paths or _PRODUCTION_PATHS + _NON_PRODUCTION_PATHS
                    ),
                    "is_secret": is_secret,
                }

    def _secrets(self) -> Iterator[tuple[str, ...]]:
        optional_prefix = self.choice(["", self._named(_CREDENTIAL_NAMES)])
        upper_alphabet = self.choice([ascii_uppercase, ascii_uppercase + digits])
        yield self.choice(KEY_PREFIXES[:2]) + self._noise(
            upper_alphabet, 16, 16
        ), optional_prefix
        yield self.choice(KEY_PREFIXES[2:-2]) + self._noise(
            _ALPHANUMERIC, 20, 60
        ), optional_prefix
        yield self.choice(KEY_PREFIXES[-2:]) + self._noise(
            _BASE64, 60, 400
        ), optional_prefix
        yield self._noise(self.choice([_ALPHANUMERIC, _BASE64]), 32, 64), ""
        for alphabet in (_HEX, _HEX.upper(), _BASE64, ascii_lowercase + digits):
            yield self._noise(alphabet, 10, self.choice([20, 64])), self._named(
                _CREDENTIAL_NAMES
            )
        yield self._noise(_ALPHANUMERIC + "!#&*", 8, 24), f"postgres://{self._word()}:"
        password = (
            self._word().capitalize()
            + self._noise(digits, 1, 4)
            + self._noise("!#$*", 0, 2)
        )
        yield password, self._named(_CREDENTIAL_NAMES)
        yield self._weak_password(), self._named(_CREDENTIAL_NAMES), *_PRODUCTION_PATHS

    def _false_alarms(self) -> Iterator[tuple[str, ...]]:
        generic_prefix = self.choice(["", "", self._named([self._word()])])
        harmless_prefix = self.choice(["", self._named(_HARMLESS_NAMES)])
        words = self.sample(DICTIONARY, self.randint(3, 5))
        case_fn = self.choice([str.lower, str.capitalize, str.upper])
        yield case_fn(self._word(8, 14)), generic_prefix
        yield case_fn(self._word(4, 9)), self.choice(
            [generic_prefix, self.choice(_CREDENTIAL_NAMES) + " "]
        )
        identifier = self.choice(["", "_", "-", "/"]).join(map(case_fn, words))
        yield identifier + self._noise(digits, 0, 2), generic_prefix
        yield self._noise(
            self.choice([digits, digits + "-", digits + "."]), 8, 24
        ), generic_prefix
        yield str(uuid.UUID(int=self.getrandbits(128))), harmless_prefix
        yield self._noise(self.choice([_HEX, _HEX.upper()]), 16, 64), harmless_prefix
        yield self._noise(_BASE64, 24, 400), self.choice(
            ["base64,", self._named(_HARMLESS_NAMES)]
        )
        filler = self.choice(
            [self.choice("xX*0-_") * self.randint(8, 40), digits, ascii_lowercase]
        )
        yield filler, self.choice(["", self._named(_CREDENTIAL_NAMES)])
        placeholder = self.choice(["", "_", "-", "."]).join(
            map(case_fn, words[: self.randint(2, 4)])
        )
        yield placeholder, self._named(_CREDENTIAL_NAMES)
        template_var = (
            self.choice(["${%s}", "{{%s}}", "$%s", "[%s]"]) % self._word(4, 8).upper()
        )
        yield template_var, self._named(_CREDENTIAL_NAMES)
        yield self._weak_password(), self._named(
            _CREDENTIAL_NAMES
        ), *_NON_PRODUCTION_PATHS

    def _noise(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _word(self, min_syllables: int = 2, max_syllables: int = 5) -> str:
        syllables = range(self.randint(min_syllables, max_syllables))
        return "".join(
            self._noise("bcdfghlmnprst", 1, 2) + self.choice("aeiou") for _ in syllables
        )

    def _prose(self) -> str:
        return " ".join(
            self.choice([self._word(), self.choice(DICTIONARY)]) for _ in range(3)
        )

    def _named(self, names: tuple[str, ...] | list[str]) -> str:
        return self.choice(names) + self.choice(_ASSIGNMENTS)

    def _weak_password(self) -> str:
        return self.choice(DICTIONARY) + self._noise(digits, 3, 4)
