"""Batch LLM inference over DataFrames.

Model calls are by far the most expensive step in any job, so prompts are deduplicated and responses
are materialized before use. Re-reading a result or losing an executor later neither repeats a call
nor changes a response.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.enrichment import prompts
from shoptrail.enrichment.backends import ModelBackend
from shoptrail.functions.text import FAIL, strip
from shoptrail.operators.relational import join_on_keys
from shoptrail.sources import scratch
from shoptrail.sources.stored import Table, new_load_id

NO_EXPLANATION = "The model gave no explanation."

# Prompts per task between commits, for backends with and without a task concurrency limit.
PROMPTS_PER_LIMITED_TASK = 250
PROMPTS_PER_UNLIMITED_TASK = 100_000


@dataclass(frozen=True)
class ResponseCheckpoint:
    """Commits responses incrementally so that the job identified by ``work`` can be resumed."""

    table: Table
    work: str
    prompts_per_commit: int | None = None

    def replies(self) -> DataFrame:
        """Return the ``prompt`` and ``reply`` pairs committed for this job."""
        load_ids = (load.load_id for load in self.table.loads())
        return self.table.read_loads(
            *(load_id for load_id in load_ids if load_id.startswith(f"{self.work}-"))
        )

    def complete(self, prompts_df: DataFrame, backend: ModelBackend) -> None:
        """Run inference on prompts that are not yet checkpointed, committing after each batch."""
        spark = prompts_df.sparkSession
        batch_size = self.prompts_per_commit or (
            PROMPTS_PER_LIMITED_TASK * backend.tasks
            if backend.tasks
            else PROMPTS_PER_UNLIMITED_TASK * spark.sparkContext.defaultParallelism
        )
        with scratch.scope(spark):
            pending_df = (
                prompts_df.select("prompt")
                .distinct()
                .join(self.replies(), "prompt", "anti")
            )
            for batch_df in _split_into_batches(pending_df, batch_size):
                self.table.append(
                    _generate_responses(batch_df, backend),
                    f"{self.work}-{new_load_id()}",
                )


def run_inference(
    df: DataFrame,
    input_cols: Sequence[str],
    prompt: Column,
    backend: ModelBackend,
    checkpoint: ResponseCheckpoint | None = None,
) -> DataFrame:
    """Return each distinct row of the string columns ``input_cols`` with the model's ``reply``.

    With a ``checkpoint``, committed responses survive a job failure and at most one batch is lost.
    """
    prompts_df = df.select(*input_cols).distinct().withColumn("prompt", prompt)
    if checkpoint is None:
        return scratch.save(_generate_responses(prompts_df, backend).drop("prompt"))
    checkpoint.complete(prompts_df, backend)
    return prompts_df.join(checkpoint.replies(), "prompt").drop("prompt")


def label_sessions(
    sessions_df: DataFrame,
    backend: ModelBackend,
    checkpoint: ResponseCheckpoint | None = None,
) -> DataFrame:
    """Add the model's ``intent`` and ``reasoning`` to sessions. The input is scanned repeatedly."""
    inputs_df = prompts.with_session_texts(sessions_df)
    responses_df = run_inference(
        inputs_df,
        prompts.SESSION_TEXT_COLUMNS,
        prompts.intent_prompt(),
        backend,
        checkpoint,
    )
    labels_df = prompts.parse_intent_replies(responses_df)
    labelled_df = join_on_keys(
        inputs_df, labels_df, prompts.SESSION_TEXT_COLUMNS, "left"
    )
    return labelled_df.select(*sessions_df.columns, "intent", "reasoning")


def explain_anomalies(anomalies_df: DataFrame, backend: ModelBackend) -> DataFrame:
    """Add ``ai_reasoning`` based on each anomaly's type and details. The input is scanned twice."""
    input_cols = ["anomaly_type", "details"]
    responses_df = _generate_explanations(
        anomalies_df, input_cols, prompts.ANOMALY_PROMPT, backend
    )
    return join_on_keys(
        anomalies_df,
        responses_df.withColumnRenamed("reply", "ai_reasoning"),
        input_cols,
        "left",
    )


def explain_quality_failures(results_df: DataFrame, backend: ModelBackend) -> DataFrame:
    """Add ``ai_explanation`` to check results. Passing checks skip inference and get null."""
    input_cols = ["check_name", "details"]
    failures_df = results_df.where(F.col("status") == FAIL)
    responses_df = _generate_explanations(
        failures_df, input_cols, prompts.QUALITY_PROMPT, backend
    )
    explanations_df = responses_df.withColumnRenamed("reply", "ai_explanation")
    return join_on_keys(results_df, explanations_df, input_cols, "left")


def _generate_responses(prompts_df: DataFrame, backend: ModelBackend) -> DataFrame:
    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = backend.complete(batch["prompt"].tolist())
            yield batch.assign(reply=pd.array(responses, dtype=object))

    schema = ", ".join(f"{column} string" for column in (*prompts_df.columns, "reply"))
    if backend.tasks is not None:
        prompts_df = prompts_df.repartition(backend.tasks)
    return prompts_df.mapInPandas(predict_batches, schema)


def _split_into_batches(prompts_df: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Hash prompts into batches of about ``batch_size``, each readable without a full scan."""
    num_batches = math.ceil(prompts_df.count() / batch_size)
    batched_df = prompts_df.withColumn(
        "batch", F.pmod(F.xxhash64("prompt"), F.lit(num_batches))
    )
    if num_batches > 1:
        batched_df = scratch.save(batched_df, partition_by="batch")
    return (
        batched_df.where(F.col("batch") == i).drop("batch") for i in range(num_batches)
    )


def _generate_explanations(
    df: DataFrame, input_cols: Sequence[str], template: str, backend: ModelBackend
) -> DataFrame:
    responses_df = run_inference(
        df, input_cols, F.format_string(template, *input_cols), backend
    )
    explanation = F.nullif(strip(F.col("reply")), F.lit(""))
    return responses_df.withColumn(
        "reply", F.coalesce(explanation, F.lit(NO_EXPLANATION))
    )
