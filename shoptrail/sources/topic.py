"""The event topic, backed by Kafka or by a directory of Parquet files.

Both use the same message schema: topic_partition, topic_offset, payload and produced_at.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.clock import to_utc_ntz, utc_now
from shoptrail.operators.messages import encode_events
from shoptrail.schemas import MESSAGES
from shoptrail.sources import files

# Maximum micro-batch size for file sources. This also bounds reprocessing after a restart.
MAX_BATCH_BYTES = 8 * 1024**3

# monotonically_increasing_id() holds a row's position within its partition in the low 33 bits.
_ROWS_PER_PARTITION = 1 << 33


class Topic(Protocol):
    """Interface for publishing messages and consuming them as a stream."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic. A query with a checkpoint resumes from its saved offsets."""

    def send(self, payloads: DataFrame) -> None:
        """Publish each row's ``payload`` column as a message without a key."""


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish typed events as JSON messages in the format that the loader reads."""
    topic.send(encode_events(events))


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    start: str = "earliest"
    messages_per_batch: int = 10_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start,
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic, beginning at ``start`` unless the query has a checkpoint."""
        records = spark.readStream.format("kafka").options(**self.read_options()).load()
        return messages_from_records(records)

    def send(self, payloads: DataFrame) -> None:
        """Publish from all executors. Delivery is at-least-once: task retries may duplicate."""
        values = payloads.select(F.col("payload").alias("value"))
        values.write.format("kafka").options(**self.write_options()).save()


def messages_from_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("value").alias("payload"),
        to_utc_ntz(F.col("timestamp")).alias("produced_at"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files, for backfills and runs without a broker."""

    path: str
    bytes_per_batch: int = MAX_BATCH_BYTES

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(MESSAGES).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the directory's files, oldest first."""
        reader = spark.readStream.schema(MESSAGES)
        return reader.option("maxBytesPerTrigger", self.bytes_per_batch).parquet(
            self.path
        )

    def send(self, payloads: DataFrame) -> None:
        """Append messages without a shuffle: each task writes its own topic partition."""
        row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
        payloads.select(
            F.spark_partition_id().cast("bigint").alias("topic_partition"),
            (row_index + self._next_offset(payloads.sparkSession)).alias(
                "topic_offset"
            ),
            "payload",
            utc_now().alias("produced_at"),
        ).write.mode("append").parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not files.glob(spark, self.path):
            return 0
        return self.read(spark).agg(F.max("topic_offset") + 1).first()[0] or 0
