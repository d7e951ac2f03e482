"""Strict JSON parsing and access to top-level keys.

``with_parsed_json`` extracts the requested keys in a single pass, and the other functions read the
columns it adds. That pass cannot distinguish a missing key from a JSON null, or a number from a
quoted number. Where this matters, the few ambiguous rows are re-parsed. Parsing every document as
a variant would also resolve these cases, but at more than twice the cost.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import map_lookup

_TEXT_COLUMN = "_json_text"
_VALUES_COLUMN = "_json_values"

# Spark's parsers ignore content after the first value, so the input is wrapped in an array ending
# in this unguessable sentinel. The sentinel is the second element only if the input is one value.
_MARKER = f"m{secrets.token_hex(8)}"
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_UNLIMITED_JSON_OPTIONS = {
    "maxStringLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}

# The parser's key length limit is not configurable, so longer keys are replaced with empty strings.
_MAX_KEY_LENGTH = 50_000
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_OVERLONG_KEY = rf'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}}){{{_MAX_KEY_LENGTH // 2},}}+(?="\s*:)'

_PLAIN_DECIMAL = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
# Matches serialized non-string values. A number that overflows a double is serialized in quotes.
_MAYBE_NON_STRING = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*+)\z)'

# Patterns for a serialized double, and for a number that may exceed a double's precision or range.
_SERIALIZED_DOUBLE = r'\A(?:-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")\z'
_MAY_EXCEED_DOUBLE = r"[\d.]{17}|[eE][+-]?\d{3}"

_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def with_parsed_json(df: DataFrame, text: Column, keys: Sequence[str]) -> DataFrame:
    """Extract top-level ``keys`` from ``text``. Values are null unless it is a single JSON object.

    Duplicate keys resolve to the last value. For variants, Spark only supports this through a
    session config, which this function enables and leaves on because it is read at execution time.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = ", ".join(f"`{key}` string" for key in (*keys, _MARKER))
    wrapped = F.concat(
        F.lit(f'{{"{_MARKER}":['), _TEXT_COLUMN, F.lit(f',{{"{_MARKER}":""}}]}}')
    )
    schema = f"{_MARKER} array<struct<{fields}>>, fault string"
    parsed = F.from_json(
        wrapped, schema, _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS
    )
    sanitized = F.regexp_replace(
        text, f'"(?:{_OVERLONG_KEY}|({_STRING_BODY}))("?)', '"$1$2'
    )
    payload, sentinel = (
        F.get(F.col(_VALUES_COLUMN)[_MARKER], index) for index in (0, 1)
    )
    is_valid = F.col(_VALUES_COLUMN)["fault"].isNull() & sentinel[_MARKER].isNotNull()
    return (
        df.withColumn(
            _TEXT_COLUMN,
            F.when(F.octet_length(text) > _MAX_KEY_LENGTH, sanitized).otherwise(text),
        )
        # The generator blocks predicate pushdown, so filters do not re-parse the JSON.
        .withColumn(_VALUES_COLUMN, F.explode(F.array(parsed))).withColumn(
            _VALUES_COLUMN, F.when(is_valid, payload)
        )
    )


def is_json_object() -> Column:
    """Check whether the input is exactly one JSON object."""
    return F.isnotnull(_VALUES_COLUMN)


def is_valid_json() -> Column:
    """Check whether the input is exactly one JSON value of any type."""
    # Only a single JSON value is valid both as an object field value and as array contents.
    wrapped = F.concat(
        F.lit('{"a":'),
        _TEXT_COLUMN,
        F.lit(',"b":['),
        _TEXT_COLUMN,
        F.lit(f'],"{_MARKER}":""}}'),
    )
    parsed = F.from_json(
        wrapped,
        f"{_MARKER} string, fault string",
        _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
    )
    return _short_circuit_or(is_json_object(), parsed[_MARKER].isNotNull())


def json_variant() -> Column:
    """Parse input that passes ``is_valid_json`` as a variant, or null if not representable."""
    return F.try_parse_json(_TEXT_COLUMN)


def document_type() -> Column:
    """Return the top-level JSON type of input that passes ``is_valid_json``."""
    first_char = F.regexp_extract(_TEXT_COLUMN, r"\A\s*+(.)", 1)
    return F.coalesce(map_lookup(first_char, _JSON_TYPE_BY_FIRST_CHAR), F.lit("number"))


def json_text(key: str) -> Column:
    """Return a key's value as text: strings unescaped, JSON null as null, else compact JSON."""
    return F.col(_VALUES_COLUMN)[key]


def json_exact_text(key: str) -> Column:
    """Like ``json_text``, but preserve the original text of numbers that do not fit a double."""
    text = json_text(key)
    quoted_json = F.regexp_replace(
        _TEXT_COLUMN, rf'"({_STRING_BODY})"|(-?\d[\d.eE+-]*+)', '"$1$2"'
    )
    raw_text = F.from_json(quoted_json, f"`{key}` string", _UNLIMITED_JSON_OPTIONS)[key]
    may_be_rounded = (text.contains(".") | text.startswith('"')) & text.rlike(
        _SERIALIZED_DOUBLE
    )
    exact_text = F.regexp_substr(raw_text, F.lit(f".*(?:{_MAY_EXCEED_DOUBLE}).*"))
    return F.coalesce(
        F.when(F.coalesce(may_be_rounded, F.lit(False)), exact_text), text
    )


def has_value(key: str) -> Column:
    """Check whether the object contains ``key`` with a value other than JSON null."""
    return json_text(key).isNotNull()


def has_key(key: str) -> Column:
    """Check whether the object contains ``key``, even if its value is JSON null."""
    return _short_circuit_or(
        has_value(key), is_json_object() & _variant_value(key).isNotNull()
    )


def json_string(key: str) -> Column:
    """Return a key's value if it is a JSON string, otherwise null."""
    text = json_text(key)
    validated_text = F.when(json_type(_variant_value(key)) == "string", text)
    return F.when(text.rlike(_MAYBE_NON_STRING), validated_text).otherwise(text)


def json_number(key: str) -> Column:
    """Return a key's value as a double, accepting a JSON number or a plain decimal string."""
    text = json_text(key)
    variant = _variant_value(key)
    variant_number = F.when(json_type(variant) == "number", variant.try_cast("double"))
    return F.when(~text.rlike(_PLAIN_DECIMAL), variant_number).otherwise(
        text.try_cast("double")
    )


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, object or array."""
    return map_lookup(
        F.regexp_extract(F.schema_of_variant(variant), r"\A[A-Z]+", 0), _JSON_TYPES
    )


def _variant_value(key: str) -> Column:
    return F.from_json(_TEXT_COLUMN, f"`{key}` variant", _UNLIMITED_JSON_OPTIONS)[key]


def _short_circuit_or(fast_path: Column, slow_path: Column) -> Column:
    """Like ``|``, but prevent Spark from hoisting ``slow_path`` and evaluating it for every row."""
    return F.coalesce(F.when(fast_path, True), slow_path)
