"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    " Two  WORDS\n",
    "it's 12.5% — naïve e\u0301 ΟΔΟΣ İ\u00a0x\u2028y\x1c\x85 \x00z",
    "日本語のテキストには空白がありません。🌿👩\u200d🌾",
    "a <|endoftext|> b",
]

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = """
    text_hash deliveries value name position width shard rank identity kept keep_id group_size node
    label rows digest row word words window held_out quality score piece start length ids offset
    count end path before after _salt _shard _right_doc_id""".split()


def prose(seed: object, words: int) -> str:
    """Generate deterministic synthetic text in which short words repeat most often."""
    rng = random.Random(str(seed))
    syllables = "an be co di el fo gu ha in jo ka lu mé no".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding a null source and CLASHING_COLUMNS."""
    extra_columns = {"source": F.lit(None).cast("string")} | dict.fromkeys(
        CLASHING_COLUMNS, F.lit("extra")
    )
    return make_df(spark, rows, "doc_id bigint, text string").withColumns(extra_columns)


def make_numbered_documents_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def load_texts(data_dir: str) -> dict[int, str]:
    """Load a dataset's texts keyed by doc_id, replacing nulls with empty strings."""
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {
        doc_id: text or "" for doc_id, text in zip(columns["doc_id"], columns["text"])
    }


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by explain()."""
    df.explain()
    return capsys.readouterr().out
