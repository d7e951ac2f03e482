"""Small text helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "PASS"
FAIL = "FAIL"

# Every character that Python treats as whitespace; the last is the ideographic space, U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    map_col = F.create_map(*(F.lit(part) for item in mapping.items() for part in item))
    return map_col[key]


def check_status(failed: Column) -> Column:
    """Return 'FAIL' where ``failed`` is true and 'PASS' otherwise."""
    return F.when(failed, FAIL).otherwise(PASS)
