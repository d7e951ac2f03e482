"""Detect and redact credentials in text using only Spark SQL functions.

A high-recall regex finds candidates, and a random forest trained on labelled findings filters out
false positives. Rows are scanned independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.expressions import let, running_sums
from shoptrail.llm.documents import text_or_empty
from shoptrail.llm.forest import RandomForest, fit_forest
from shoptrail.llm.secret_features import DICTIONARY, extract_features

THRESHOLD = 0.5
MASK = "[SECRET]"

_CONTEXT_CHARS = 48
# Match prefixes that are excluded from the candidate value: a URL username or an assignment.
_URL_USER_PATTERN = r"://[^\s:/@]{1,64}+:"
_ASSIGNMENT_PATTERN = r"""[=:](?!//)[ \t]{0,4}+["']?+"""
_PADDING_PATTERN = r"""(?:={1,2}+(?![\w"']))?"""
_CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!-))*+-----END [A-Z ]{1,40}-----",
        rf"{_URL_USER_PATTERN}[^\s/@]++(?=@)",
        rf"""{_ASSIGNMENT_PATTERN}(?!-----BEGIN|\w{{1,16}}://)[^\s"'`,;<>()=]{{8,}}+{_PADDING_PATTERN}""",
        rf"(?<![\w+/-])(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|[\w+/-]{{16,}}+{_PADDING_PATTERN})",
    ]
)


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest and the dictionary used to extract its features."""

    forest: RandomForest
    dictionary: Collection[str]

    def score(self, finding: Column) -> Column:
        """Return the probability that a ``(value, before, after, path)`` struct is a secret."""
        return let(_extract_features(finding, self.dictionary), self.forest.predict)


def fit_scanner(
    findings: DataFrame, dictionary: Collection[str] = DICTIONARY
) -> SecretScanner:
    """Train on rows of ``value``, ``before``, ``after``, ``path`` and a boolean ``is_secret``.

    The input can be ``starter_findings``, labelled ``find_secrets`` output, or both. Null strings
    are treated as empty, and unlabelled rows are ignored.
    """
    fields = (
        F.coalesce(n, F.lit("")).alias(n) for n in ("value", "before", "after", "path")
    )
    features = let(
        F.struct(*fields), lambda finding: _extract_features(finding, dictionary)
    )
    examples = findings.select(
        features.alias("features"), F.col("is_secret").alias("label")
    )
    return SecretScanner(fit_forest(examples), dictionary)


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    path: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Scan each full text and return one row per candidate that scores at least ``threshold``.

    Returns ``doc_id``, ``start`` and ``end`` (zero-based code point offsets), ``score``, and the
    model inputs ``value``, ``before``, ``after`` and ``path``. A threshold of 0 returns all
    candidates. Null and empty texts have none, and a null path is treated as empty. Duplicate rows
    produce duplicate findings, other columns are ignored, and empty input gives an empty result.
    """

    def locate_findings(segments: Column) -> Column:
        def build_result(segment: Column, end: Column) -> Column:
            finding = segment["finding"]
            return F.struct(
                (end - F.length(finding["value"])).alias("start"),
                end.alias("end"),
                segment["score"].alias("score"),
                *(
                    finding[name].alias(name)
                    for name in ("value", "before", "after", "path")
                ),
            )

        lengths = F.transform(
            segments, lambda s: F.length(s["plain"]) + F.length(s["finding"]["value"])
        )
        results = F.zip_with(segments, running_sums(lengths), build_result)
        return F.filter(results, lambda result: result["score"] >= threshold)

    return docs.select(
        "doc_id", F.inline(let(_split_and_score(scanner, path), locate_findings))
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    path: str = "source",
    threshold: float = THRESHOLD,
    mask: str = MASK,
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in ``text`` with ``mask``.

    All rows, columns and remaining text are preserved. Null text stays null.
    """

    def redact_segment(segment: Column) -> Column:
        replacement = F.when(segment["score"] >= threshold, mask).otherwise(
            segment["finding"]["value"]
        )
        return F.concat_ws("", segment["plain"], replacement)

    redacted = F.array_join(
        F.transform(_split_and_score(scanner, path), redact_segment), ""
    )
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted))


def _extract_features(finding: Column, dictionary: Collection[str]) -> Column:
    return extract_features(
        *(finding[name] for name in ("value", "before", "after", "path")), dictionary
    )


def _split_and_score(scanner: SecretScanner, path: str) -> Column:
    """Split text into ``plain`` segments, each except the last followed by a scored ``finding``."""
    source_path = F.coalesce(F.col(path).cast("string"), F.lit(""))

    def split_on_matches(matches: Column) -> Column:
        def build_segments(gaps: Column) -> Column:
            def build_segment(gap: Column, i: Column) -> Column:
                match = F.get(matches, i)
                prefix = F.regexp_extract(
                    match, rf"\A(?:{_URL_USER_PATTERN}|{_ASSIGNMENT_PATTERN})?", 0
                )
                before = F.concat_ws("", F.get(matches, i - 1), gap, prefix)
                finding = F.struct(
                    F.substr(match, F.length(prefix) + 1).alias("value"),
                    F.right(before, F.lit(_CONTEXT_CHARS)).alias("before"),
                    F.left(F.get(gaps, i + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
                    source_path.alias("path"),
                )
                return F.struct(
                    F.concat_ws("", gap, prefix).alias("plain"),
                    F.when(match.isNotNull(), finding).alias("finding"),
                )

            return F.transform(gaps, build_segment)

        unsplit = F.array(text_or_empty())
        gaps = F.when(
            F.size(matches) > 0, F.split(text_or_empty(), _CANDIDATE_PATTERN)
        ).otherwise(unsplit)
        return let(gaps, build_segments)

    def score_segment(segment: Column) -> Column:
        finding = segment["finding"]
        return segment.withField(
            "score", F.when(finding.isNotNull(), scanner.score(finding))
        )

    return F.transform(
        let(
            F.regexp_extract_all(text_or_empty(), F.lit(_CANDIDATE_PATTERN), 0),
            split_on_matches,
        ),
        score_segment,
    )
