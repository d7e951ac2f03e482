"""Format chosen and rejected conversations as preference examples using only Spark SQL functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.functions.expressions import running_sums

CHOSEN = "chosen"
REJECTED = "rejected"
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around a turn's role and content. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each pair's longest common prefix of turns as ``prompt`` and the rest as completions.

    ``turns`` has ``pair_id``, ``side`` ('chosen' or 'rejected'), ``turn``, ``role`` and ``text``.
    The prompt followed by ``chosen`` or ``rejected`` gives that full conversation. ``chosen_mask``
    and ``rejected_mask`` list the spans to train on, as code point offsets into the completion: the
    content and end-of-turn marker of each turn with a trained role. Masks are derived from the turn
    structure, so markers inside a text cannot shift them. ``usable`` is true if both completions
    have such a span.

    Each row covers ``turns_per_part`` turn numbers, so a very long conversation is never collected
    in one task. It spans several rows, whose columns continue in ``part`` order.

    Duplicate rows count once. Different turns with the same number are all kept, ordered by role
    and text. A null turn number defaults to 0, a null text to empty and a null role to 'unknown'.
    Rows with a null ``pair_id`` or an invalid side are dropped, and other columns are ignored.
    Identical conversations give empty completions, a missing side gives an empty prompt, and empty
    input gives empty output.
    """
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(0))
    turn = F.struct(
        turn_number.alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def collect_turns(side: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(
            side
        )

    parts = (
        turns.filter(all_not_null("pair_id") & F.col("side").isin(CHOSEN, REJECTED))
        .groupBy("pair_id", F.floor(turn_number / turns_per_part).alias("part"))
        .agg(collect_turns(CHOSEN), collect_turns(REJECTED))
        .withColumn(
            "first_difference", _first_difference(F.col(CHOSEN), F.col(REJECTED))
        )
    )
    first_diverging_part = F.min(F.when(F.col("first_difference") > 0, F.col("part")))
    parts_after_divergence = parts.select(
        "pair_id",
        "part",
        first_diverging_part.over(Window.partitionBy("pair_id")).alias("diverged_in"),
    ).filter(F.col("part") > F.col("diverged_in"))
    prefix_length = (
        F.when(all_not_null("diverged_in"), 0)
        .when(F.col("first_difference") > 0, F.col("first_difference") - 1)
        .otherwise(F.size(CHOSEN))
    )
    split_parts = (
        parts.join(
            parts_after_divergence.hint("shuffle_hash"), ["pair_id", "part"], "left"
        )
        .withColumn("prompt_turns", prefix_length.cast("int"))
        .withColumns(
            {"prompt": F.slice(CHOSEN, 1, F.col("prompt_turns"))}
            | {
                s: F.slice(s, F.col("prompt_turns") + 1, F.size(s))
                for s in (CHOSEN, REJECTED)
            }
        )
    )
    return split_parts.select(
        "pair_id",
        "part",
        "prompt_turns",
        *(
            render(F.col(name), template).alias(name)
            for name in ("prompt", CHOSEN, REJECTED)
        ),
        *(
            loss_mask(F.col(side), template).alias(f"{side}_mask")
            for side in (CHOSEN, REJECTED)
        ),
    ).withColumn("usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0))


def render(turns: Column, template: ChatTemplate) -> Column:
    """Render an array of turns, each with ``role`` and ``text``, as a single string."""
    return F.array_join(
        F.transform(turns, lambda turn: _render_turn(turn, template)), ""
    )


def loss_mask(turns: Column, template: ChatTemplate) -> Column:
    """Return the ``start`` and ``end`` offsets of the trained roles' spans in the rendered turns."""

    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.separator)
        start = end - len(template.end_of_turn) - F.length(turn["text"])
        is_trained = turn["role"].isin(*template.trained_roles)
        return F.when(is_trained, F.struct(start.alias("start"), end.alias("end")))

    turn_ends = running_sums(
        F.transform(turns, lambda turn: F.length(_render_turn(turn, template)))
    )
    return F.array_compact(F.zip_with(turns, turn_ends, build_span))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role),
        turn["role"],
        F.lit(template.after_role),
        turn["text"],
        F.lit(template.end_of_turn + template.separator),
    )


def _first_difference(left: Column, right: Column) -> Column:
    """Return the 1-based index of the first differing or missing turn, or 0 if all turns match."""

    def is_same_turn(a: Column, b: Column) -> Column:
        return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])

    return F.array_position(F.zip_with(left, right, is_same_turn), False)
