"""Logistic regression with a fallback for empty or single-class training data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.learning.holdout import TRAIN


def with_probability(examples: DataFrame, label_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the predicted probability that ``label_col`` is 1.

    Expects a materialized DataFrame with a ``features`` array. Trains on rows whose ``data_split``
    is 'train', and falls back to their smoothed positive rate if either class is missing.
    """
    examples = examples.withColumn("features", array_to_vector(F.col("features")))
    training = examples.filter(F.col("data_split") == TRAIN)
    num_rows, num_positives = training.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    if not 0 < num_positives < num_rows:
        return examples.withColumn(
            output_col, F.lit((num_positives + 1) / (num_rows + 2))
        )
    model = LogisticRegression(labelCol=label_col, regParam=1e-3, tol=1e-4).fit(
        training
    )
    return model.transform(examples).withColumn(
        output_col, vector_to_array(F.col("probability"))[1]
    )
