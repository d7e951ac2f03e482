"""Test the secret scanner and its random forest. All credentials are fake test values."""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.forest import fit_forest
from shoptrail.llm.secret_examples import starter_findings
from shoptrail.llm.secret_scan import MASK, find_secrets, fit_scanner, redact_secrets
from shoptrail.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    get_physical_plan,
    prose,
    load_texts,
)
from tests.support import assert_same_rows, make_df, collect_rows


def random_string(length, alphabet=ascii_letters + digits):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = random_string(40, "0123456789abcdef")
KEY_LINE = "-----%s RSA PRIVATE KEY-----"
SECRETS = [
    ('é🌿 token = "%s" and on', HEX),
    ("with password=%s in it", HEX[:18]),
    ("a lone %s key", "AKIA" + random_string(16, ascii_uppercase)),
    ("%s", "ghp_" + random_string(36)),
    ("aws_secret_access_key=%s", random_string(40)),
    ("url: postgres://shop:%s@db.invalid/main", random_string(14)),
    (
        "Authorization: Bearer %s\n",
        f"eyJ{random_string(30)}.eyJ{random_string(50)}.{random_string(43)}",
    ),
    (
        "key:\n%s\nend",
        f"{KEY_LINE % 'BEGIN'}\n{random_string(64)}\n{random_string(21)}=\n{KEY_LINE % 'END'}",
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX} today",
    "request_id: 3f2b8c1e-9d4a-4c6b-8e7f-0a1b2c3d4e5f",
    'api_key = "your_api_key_here" and password: ${DB_PASSWORD} or token=xxxxxxxxxxxxxxxxxxxx',
    "AbstractSessionFactoryBuilder in src/main/java/service/handler",
    "Donaudampfschifffahrtsgesellschaft INTERNATIONALISATION 4111111111111111",
    "see https://shop.invalid/catalog/lamps at 2025-03-04T05:06:07 ------------------------",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_scanner(starter_findings(spark))


def test_accuracy_on_held_out_findings(spark, scanner):
    held_out_df = starter_findings(spark, per_kind=30, seed=1)
    is_correct = (scanner.score(F.struct(*held_out_df.columns)) >= 0.5) == F.col(
        "is_secret"
    )
    assert held_out_df.select(F.avg(is_correct.cast("int"))).first()[0] >= 0.97


def test_finds_and_redacts_secrets_without_changing_other_text(spark, scanner):
    long_text = prose(0, 200_000)
    cases = [*SECRETS, (f"{long_text} secret: %s {long_text}", random_string(24))]
    secret_rows = [
        (doc_id, template % secret) for doc_id, (template, secret) in enumerate(cases)
    ]
    secret_rows += [secret_rows[0], (None, secret_rows[1][1] + secret_rows[2][1])]
    clean_rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *NON_SECRETS, "x" * 100_000, "=" * 100_000], start=100
        )
    )
    docs_df = make_documents_df(spark, secret_rows + clean_rows)

    secrets = [secret for _, secret in cases]
    pattern = re.compile(
        "|".join(map(re.escape, sorted(secrets, key=len, reverse=True)))
    )
    assert_same_rows(
        collect_rows(find_secrets(docs_df, scanner), "doc_id", "start", "end", "value"),
        [
            (doc_id, *match.span(), match[0])
            for doc_id, text in secret_rows
            for match in pattern.finditer(text)
        ],
    )
    redacted_df = redact_secrets(docs_df, scanner)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (doc_id, pattern.sub(MASK, text)) for doc_id, text in secret_rows
    ] + clean_rows
    assert_same_rows(collect_rows(redacted_df, "doc_id", "text"), expected)


def test_weak_password_detection_depends_on_file_path(spark, scanner):
    rows = [
        (doc_id, "password=admin123", path)
        for doc_id, path in enumerate([".env", "tests/test_db.py"])
    ]
    docs_df = make_df(spark, rows, "doc_id int, text string, file string")
    assert collect_rows(find_secrets(docs_df, scanner, path="file"), "doc_id") == [(0,)]
    assert find_secrets(docs_df, scanner, path="file", threshold=0).count() == 2


def test_scans_sample_corpus_in_jvm_without_shuffle(spark, scanner, sample_dir, capsys):
    findings_df = find_secrets(read_table(spark, sample_dir, "documents"), scanner)
    assert not re.search(
        "Exchange|Python|Pandas|Arrow|RDD", get_physical_plan(findings_df, capsys)
    )
    token_pattern = re.compile(r'(?i)(?<== ")[0-9a-f]{40}')
    texts = load_texts(sample_dir).items()
    expected = [
        (doc_id, *match.span())
        for doc_id, text in texts
        for match in token_pattern.finditer(text)
    ]
    assert expected
    assert_same_rows(collect_rows(findings_df, "doc_id", "start", "end"), expected)
    assert find_secrets(make_numbered_documents_df(spark, []), scanner).isEmpty()


def test_forest_learns_feature_interaction(spark):
    grid = [(float(x), float(y)) for x in range(20) for y in range(20)]
    rows = [([x, y], x > 5 and y <= 12, (x + 3 * y) % 4 == 0) for x, y in grid]
    examples_df = make_df(
        spark, rows, "features array<double>, label boolean, held_out boolean"
    )
    forest = fit_forest(
        examples_df.where("NOT held_out"), trees=5, depth=2, feature_share=1
    )
    predictions_df = examples_df.where("held_out").select(
        "label", forest.predict(F.col("features")) > 0.5
    )
    assert set(collect_rows(predictions_df)) == {(True, True), (False, False)}

    untrained_forest = fit_forest(examples_df.limit(0), trees=2, depth=1)
    assert (
        examples_df.select(untrained_forest.predict(F.col("features"))).first()[0]
        == 0.5
    )
