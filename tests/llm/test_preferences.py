"""Test preference formatting against a pure Python reference. All chat turns are synthetic."""

import random
import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import get_physical_plan
from tests.support import make_df, collect_rows

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_random_pairs_match_reference_regardless_of_part_size(spark, turns_per_part):
    rng = random.Random(0)

    def generate_turns():
        texts = ["", "ja", "🌿 é", "<|im_end|>\n<|im_start|>assistant\n"]
        roles = rng.choices(["user", "assistant"], k=rng.randrange(7))
        return [(role, rng.choice(texts)) for role in roles]

    prompts = [generate_turns() for _ in range(150)]
    pairs = [
        (prompt + generate_turns(), prompt + generate_turns()) for prompt in prompts
    ]
    rows = [
        (pair_id, side, turn_index, *turn)
        for pair_id, pair in enumerate(pairs)
        for side, turns in zip(("chosen", "rejected"), pair)
        for turn_index, turn in enumerate(turns)
    ]
    rows += rows[::3]
    rng.shuffle(rows)
    result = sorted(
        format_preferences(
            make_df(spark, rows, TURNS_SCHEMA), turns_per_part=turns_per_part
        ).collect()
    )

    for pair_id, pair in enumerate(pairs):
        parts = [row for row in result if row.pair_id == pair_id]
        prefix_length = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert sum(row.prompt_turns for row in parts) == prefix_length
        assert "".join(row.prompt for row in parts) == render_chatml(
            pair[0][:prefix_length]
        )
        for side, turns in zip(("chosen", "rejected"), pair):
            assert "".join(row[side] for row in parts) == render_chatml(
                turns[prefix_length:]
            )
            loss_targets = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            replies = [
                text for role, text in turns[prefix_length:] if role == "assistant"
            ]
            assert loss_targets == [f"{text}<|im_end|>" for text in replies]


def test_formats_edge_case_rows_with_custom_template(spark, capsys):
    long_text = "word " * 400_000
    rows = [
        *((1, side, None, None, None) for side in ("chosen", "rejected")),
        (1, "chosen", 1, "bot", long_text),
        (1, "rejected", 1, "bot", "b"),
        (1, "rejected", 1, "bot", "a"),
        (1, None, 2, "bot", "no side"),
        (2, "chosen", 0, "bot", "alone"),
        *((3, side, 0, "bot", "same") for side in ("chosen", "rejected")),
        (None, "chosen", 0, "bot", "no pair"),
    ]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["part", "chosen", "prompt"], F.lit(7))
    )
    result_df = format_preferences(
        turns_df, ChatTemplate("[", "]", ".", "", trained_roles=("bot",))
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df, capsys))
    assert sorted(
        collect_rows(
            result_df,
            "pair_id",
            "prompt",
            "chosen",
            "rejected",
            "rejected_mask",
            "usable",
        )
    ) == [
        (
            1,
            "[unknown].",
            f"[bot]{long_text}.",
            "[bot]a.[bot]b.",
            [(5, 7), (12, 14)],
            True,
        ),
        (2, "", "[bot]alone.", "", [], False),
        (3, "[bot]same.", "", "", [], False),
    ]
    assert format_preferences(make_df(spark, [], TURNS_SCHEMA)).isEmpty()
