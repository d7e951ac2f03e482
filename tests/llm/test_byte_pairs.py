"""Test byte-level BPE against tiktoken and verify the encode/decode round trip."""

import base64
import hashlib
import random
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.byte_pairs import BytePairCodec
from shoptrail.llm.splitting import SPLIT_PATTERN, make_splitter
from shoptrail.llm.tables import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    prose,
    load_texts,
)
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(get_tokenizer_path(queries.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        Path(get_tokenizer_path(queries.BYTE_PAIR_RANKS)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_sample_corpus_matches_tiktoken_and_round_trips(
    spark, sample_dir, expected_ids
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = (
        (doc_id, text, expected_ids(text))
        for doc_id, text in load_texts(sample_dir).items()
    )
    assert_same_rows(
        collect_rows(queries.byte_pair_round_trip(spark, sample_dir)),
        [
            (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
            for doc_id, text, ids in encoded
        ],
    )


@pytest.mark.parametrize("max_broadcast_words", [0, 50])
def test_edge_cases_round_trip_with_low_broadcast_limit(
    spark, codec, expected_ids, max_broadcast_words
):
    rng = random.Random(0)
    random_chars = [chr(rng.randrange(0xE000, 0x33000)) for _ in range(3000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aaal.'s  \n1\u00a0é", k=60)) for _ in range(50)),
        "'s".join(random_chars),
        "".join(map(chr, range(0x3100))),
        "".join(rng.choices(ascii_lowercase, k=5000)),
        prose(0, 1000).replace(" ", ""),
        "a" * 20_001 + " " * 5000 + "." * 777,
        "b" + "a" * 1000 + " !" + "-" * 901,
        prose(1, 5000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    encoded_df = codec.encode(make_documents_df(spark, rows), max_broadcast_words)
    assert_same_rows(
        collect_rows(encoded_df.withColumn("decoded", codec.decode(F.col("ids")))),
        [
            (doc_id, expected_ids(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_character_class_splitter_matches_regex_splitter():
    rng = random.Random(1)
    alphabet = "'''strevmldS  \n\t\xa0\u2028é日1².-🌿"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(30_000)]
    class_splitter = make_splitter(SPLIT_PATTERN)
    regex_splitter = make_splitter(f"(?:{SPLIT_PATTERN})")
    for batch in (pa.array(texts)[3:], pa.array(["", ""]), pa.array(["'"])):
        assert class_splitter(batch).equals(regex_splitter(batch))


def test_decode_preserves_partial_utf8_and_skips_unknown_ids(
    spark, codec, expected_ids
):
    partial_ids = expected_ids("\U00010348")[:1]
    ids_df = make_df(
        spark, [(partial_ids,), (None,), ([-1, None, 10**6],)], "ids array<int>"
    )
    prefix, null_result, unknown_result = (
        data for (data,) in collect_rows(ids_df.select(codec.decode(F.col("ids"))))
    )
    assert 0 < len(prefix) < 4 and "\U00010348".encode().startswith(prefix)
    assert (null_result, unknown_result) == (None, b"")


def test_empty_input_returns_no_rows(spark, codec):
    assert codec.encode(make_numbered_documents_df(spark, [])).isEmpty()


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        BytePairCodec({b"a": 0})
