"""A lightweight classifier trained on logged intents to label sessions without external model calls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.learning.holdout import HOLDOUT, TRAIN, holdout_cutoff, data_split
from shoptrail.operators.intents import INTENTS, latest_labels
from shoptrail.operators.relational import lookup_join
from shoptrail.operators.sessions import FUNNEL_FLAG_COLUMNS
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources import scratch

FEATURES = (*FUNNEL_FLAG_COLUMNS, "session_duration_seconds", "total_events")


def predict_intent_labels(
    sessions: DataFrame, intents: DataFrame, holdout: timedelta = HOLDOUT
) -> DataFrame:
    """Predict the intent of each session with a non-null ID, using a decision tree on mart features.

    Training uses only valid labels that are more than ``holdout`` older than the latest log row,
    so the model can be evaluated by comparing logged_intent with predicted_intent on 'test' rows.
    """
    labels = latest_labels(intents.filter(F.col("intent").isin(*INTENTS)))
    split = data_split(
        F.col("classified_at"), holdout_cutoff(intents, "classified_at", holdout)
    )
    examples = scratch.save(
        lookup_join(
            sessions.filter(all_not_null("session_id")), labels, ["session_id"]
        ).select(
            *SESSION_KEY,
            F.coalesce(split, F.lit("unlabelled")).alias("data_split"),
            F.col("intent").alias("logged_intent"),
            *FEATURES,
        )
    )
    intent_names = F.lit(list(INTENTS))
    # Sessions without timestamps have a null duration; impute -1 so the tree can split on it.
    features = F.array(
        *(F.coalesce(F.col(name).cast("double"), F.lit(-1.0)) for name in FEATURES)
    )
    encoded = examples.withColumns(
        {
            "features": array_to_vector(features),
            "label": F.array_position(intent_names, F.col("logged_intent")) - 1,
        }
    )
    output_cols = [*SESSION_KEY, "data_split", "logged_intent"]
    training = encoded.filter(F.col("data_split") == TRAIN)
    if training.isEmpty():
        return examples.select(
            *output_cols, F.lit(None).cast("string").alias("predicted_intent")
        )

    tree = DecisionTreeClassifier(
        maxDepth=5, maxBins=128, minInstancesPerNode=10, seed=0
    )
    predicted = F.get(intent_names, F.col("prediction").cast("int"))
    return (
        tree.fit(training)
        .transform(encoded)
        .select(*output_cols, predicted.alias("predicted_intent"))
    )
