"""LLM prompt templates and response parsing. All expressions run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.documents import has_key, json_text, with_parsed_json
from shoptrail.functions.text import strip
from shoptrail.operators.intents import UNCLASSIFIED
from shoptrail.schemas import SESSION_KEY

INTENT_PROMPT = """\
Here is a summary of one visit to an online shop.

Length of the visit: %s
Put something in the cart: %s
Bought a product: %s
Looked at a product: %s

Pick the one label that best describes what the visitor wanted:
* ready_to_buy: they paid, or they filled the cart during a long, attentive visit
* abandoned_cart: they filled the cart and left without paying
* comparison_shopping: they took a quick look at products and made no choice
* browsing: they looked around and never touched the cart

Answer with a single JSON object and no other text. Put the label under the key "intent" and one
brief sentence that justifies it under the key "reasoning".
"""

ANOMALY_PROMPT = """\
A rule that watches an online shop's traffic raised a flag.

Finding: %s
Evidence: %s

Write one brief sentence for the shop's staff on what makes this suspicious and what is likely to be
behind it, be that a bot, a script, fraud or something harmless.
"""

QUALITY_PROMPT = """\
A routine check of an online shop's event data did not pass.

Finding: %s
Evidence: %s

Write one brief sentence, free of technical terms, on what probably caused it. If there is no reason
to worry, say that instead.
"""

SESSION_TEXT_COLUMNS = ("viewed_text", "cart_text", "purchased_text", "duration_text")

# Message prefix and maximum excerpt length for unparseable responses in the intent log.
PARSE_ERROR_PREFIX = "Could not parse model response: "
MAX_EXCERPT_CHARS = 100


def with_session_texts(sessions_df: DataFrame) -> DataFrame:
    """Add the four text columns that describe a session in the intent prompt."""

    def format_flag(flag_col: str) -> Column:
        return F.when(F.col(flag_col) == 1, "Yes").otherwise("No")

    def format_value(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit("None"))

    def format_flag_with_product(flag_col: str, product_col: str) -> Column:
        return F.concat(
            format_flag(flag_col), F.lit(" ("), format_value(product_col), F.lit(")")
        )

    return sessions_df.withColumns(
        {
            "viewed_text": format_flag_with_product("viewed", "viewed_product"),
            "cart_text": format_flag("added_to_cart"),
            "purchased_text": format_flag_with_product(
                "purchased", "purchased_product"
            ),
            "duration_text": F.concat(
                format_value("session_duration_seconds"), F.lit(" seconds")
            ),
        }
    )


def intent_prompt() -> Column:
    """Build the intent classification prompt from the columns added by ``with_session_texts``."""
    return F.format_string(
        INTENT_PROMPT, "duration_text", "cart_text", "purchased_text", "viewed_text"
    )


def intent_prompts(sessions_df: DataFrame) -> DataFrame:
    """Return each session's key, four text columns and rendered prompt."""
    inputs_df = with_session_texts(sessions_df)
    return inputs_df.select(
        *SESSION_KEY, *SESSION_TEXT_COLUMNS, intent_prompt().alias("prompt")
    )


def parse_intent_replies(responses_df: DataFrame) -> DataFrame:
    """Replace the ``reply`` column with ``parsed``, ``intent`` and ``reasoning``.

    A response must be a single JSON object with both keys; its label is not validated. Anything
    else, such as prose or fenced JSON, becomes 'unclassified' with a leading excerpt as reasoning.
    """
    response = F.col("reply")
    stripped_df = responses_df.withColumn(
        "reply", strip(F.coalesce(response, F.lit("")))
    )
    is_parsed = has_key("intent") & has_key("reasoning")
    error_message = F.concat(
        F.lit(PARSE_ERROR_PREFIX), F.substring(response, 1, MAX_EXCERPT_CHARS)
    )
    return with_parsed_json(stripped_df, response, ["intent", "reasoning"]).select(
        *(column for column in responses_df.columns if column != "reply"),
        is_parsed.alias("parsed"),
        F.when(is_parsed, json_text("intent")).otherwise(UNCLASSIFIED).alias("intent"),
        F.when(is_parsed, json_text("reasoning"))
        .otherwise(error_message)
        .alias("reasoning"),
    )
