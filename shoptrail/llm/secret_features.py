"""Feature extraction for candidate secrets and their surrounding context."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.expressions import indices, let, literal

# Common words in identifiers, paths and placeholders.
DICTIONARY = tuple("""
    access account address admin application auth base bucket buffer build cache change check class
    client cloud code config connect content context control count create data default delete demo
    develop document dummy element enter environ error event example factory fake false field file
    filter format function global group handle header here home host http image index info input
    insert item java json level library line list load local login main manage message method model
    module name network node none null number object option output package page param pass path
    placeholder port private process product project property public python query read redacted
    replace request resource response result return sample secret server service session setting
    share source state static storage string system table temp test text time todo token true type
    undefined update user util value version view window word work write your
    """.split())
# Key prefixes of well-known services. The last two entries match JWTs and PEM private keys.
KEY_PREFIXES = (
    *(
        "AKIA",
        "ASIA",
        "AIza",
        "ghp_",
        "gho_",
        "github_pat_",
        "glpat-",
        "hf_",
        "npm_",
        "sk-",
    ),
    *("sk_live_", "xoxb-", "xoxp-", "eyJ", "-----BEGIN"),
)

_CREDENTIAL_PATTERN = (
    r"pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|bearer|basic"
)
_HARMLESS_PATTERN = r"commit|sha\d*|md5|hash|digest|checksum|integrity|etag|[gu]?u?id|version|base64|public"
_NON_PRODUCTION_PATH_PATTERN = r"test|spec|example|sample|fixture|mock|docs?\b|readme"
_CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|credential|secret|deploy|\.(?:ya?ml|ini|properties|pem)\b"
)
_DICTIONARY_NGRAM_SIZE = 4


def extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Collection[str],
) -> Column:
    """Return a candidate's features as an array of rounded doubles. Arguments must be non-null.

    ``before`` and ``after`` are the surrounding text, and ``path`` is the document's source path.
    """
    length = F.greatest(F.length(value), F.lit(1))

    def rounded_ratio(count: Column) -> Column:
        return F.round(20 * count / length) / 20

    def match_ratio(pattern: str) -> Column:
        return rounded_ratio(F.regexp_count(value, F.lit(pattern)))

    features = [
        # Length and character composition.
        F.round(4 * F.log2(length)),
        match_ratio("[0-9]"),
        match_ratio(r"\p{Lu}"),
        match_ratio(r"[^\p{L}0-9]"),
        value.rlike(r"\A\p{XDigit}++\W*+\z"),
        value.rlike(rf"\A(?:{'|'.join(KEY_PREFIXES)})"),
        value.rlike(r"\A[$%{\[*/]"),
        # Character class transitions, and repeated or sequential characters.
        match_ratio(r"[0-9](?=\p{L})|\p{L}(?=[0-9])"),
        match_ratio(r"\p{Ll}(?=\p{Lu})"),
        rounded_ratio(let(value.cast("binary"), _count_sequential_bytes)),
        _dictionary_coverage(value, dictionary),
        # Surrounding context.
        before.rlike(rf"(?i)(?:{_CREDENTIAL_PATTERN})[\W_]{{1,6}}\z|://[^/\s]+:\z"),
        before.rlike(
            rf"(?i)(?<![a-z])(?:{_HARMLESS_PATTERN})(?:[\W_]key)?[\W_]{{1,6}}\z"
        ),
        before.rlike(r"""[=:]\s*["']?\z"""),
        F.concat_ws(" ", before, after).rlike(
            rf"(?i)(?<![a-z])(?:{_CREDENTIAL_PATTERN})(?![a-z])"
        ),
        # Source path.
        path.rlike(f"(?i){_NON_PRODUCTION_PATH_PATTERN}"),
        path.rlike(f"(?i){_CONFIG_PATH_PATTERN}"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _count_sequential_bytes(data: Column) -> Column:
    """Count bytes that differ from the previous byte by at most 1, as in 'xxxx', '1234' or 'abcd'."""

    def byte_at(i: Column) -> Column:
        return F.ascii(F.decode(F.substring(data, i + 1, 1), "ISO-8859-1"))

    def count_sequential(codes: Column) -> Column:
        return F.size(
            F.filter(codes, lambda code, i: F.abs(code - F.get(codes, i - 1)) <= 1)
        )

    return let(F.transform(indices(F.length(data)), byte_at), count_sequential)


def _dictionary_coverage(value: Column, dictionary: Collection[str]) -> Column:
    """Return the fraction of a value's bytes covered by 4-grams from dictionary words."""
    width = _DICTIONARY_NGRAM_SIZE
    words = (word.lower().encode() for word in dictionary)
    ngrams = {
        w[i : i + width].hex().upper() for w in words for i in range(len(w) - width + 1)
    }
    by_first_byte = [
        sorted(g for g in ngrams if int(g[:2], 16) == byte) for byte in range(256)
    ]
    ngram_lookup = literal(by_first_byte, "array<array<string>>")

    def compute_coverage(data: Column) -> Column:
        def is_ngram_start(i: Column) -> Column:
            first_byte = F.ascii(F.decode(F.substring(data, i + 1, 1), "ISO-8859-1"))
            return F.array_contains(
                ngram_lookup[first_byte], F.hex(F.substring(data, i + 1, width))
            )

        starts = F.filter(indices(F.length(data)), is_ngram_start)
        covered = F.flatten(F.transform(starts, lambda i: F.sequence(i, i + width - 1)))
        return F.size(F.array_distinct(covered)) / F.greatest(F.length(data), F.lit(1))

    return F.round(let(F.lower(value).cast("binary"), compute_coverage), 1)
