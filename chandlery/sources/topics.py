"""Kafka and file-based topics that connect the publisher to the consumer.

Both carry records with the columns `record_id`, `record_key`, `published_at` and `payload`.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.times import timestamp_of
from chandlery.sources.files import (
    set_ordered_mtimes,
    exists,
    ensure_dir,
    rename_to_final,
)
from chandlery.sources.landing import SCHEMAS
from chandlery.sources.letters import KLINE_TOPIC


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each batch is published as a directory, atomically and exactly once."""

    path: str
    records_per_file: int = 1_000_000

    def publish(self, records_df: DataFrame, load_id: str) -> None:
        """Publish a batch, skipping it if it was already published before a restart.

        Rewriting it would produce new file names, so consumers would read it twice. Each file holds a range of records
        and modification times follow that order, so consumers can read a few files at a time in sequence.
        """
        spark = records_df.sparkSession
        batch_dir = f"{self.path}/load_id={load_id}"
        if not exists(spark, batch_dir):
            staging_dir = f"{self.path}/.draft-{uuid.uuid4().hex}"
            records_df.orderBy("record_id").write.option(
                "maxRecordsPerFile", self.records_per_file
            ).parquet(staging_dir)
            set_ordered_mtimes(spark, staging_dir, "*.parquet")
            rename_to_final(spark, staging_dir, batch_dir)

    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        """Stream records from the beginning, with at most `batch_size` files per micro-batch."""
        ensure_dir(spark, self.path)
        reader = spark.readStream.options(
            **{"maxFilesPerTrigger": batch_size} if batch_size else {}
        )
        return reader.schema(SCHEMAS["kline_records"]).parquet(
            self.path, recursiveFileLookup=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        ensure_dir(spark, self.path)
        return spark.read.schema(SCHEMAS["kline_records"]).parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str = KLINE_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records_df: DataFrame, load_id: str) -> None:
        """Publish a batch to Kafka."""
        to_kafka(records_df).write.format("kafka").options(
            **self._settings(topic=self.name)
        ).save()

    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        """Stream from the checkpoint, or else the latest offsets, with at most `batch_size` records per micro-batch."""
        rate_limit = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        options = self._settings(
            subscribe=self.name, startingOffsets="latest", **rate_limit
        )
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FolderTopic | KafkaTopic


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert records to Kafka key/value rows, ordered within each key because offsets are assigned on arrival."""
    sorted_df = records_df.repartition("record_key").sortWithinPartitions("record_id")
    return sorted_df.select(
        F.col("record_key").alias("key"), F.col("payload").alias("value")
    )


def from_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to records. Each series stays in one Kafka partition, so offsets define its order."""
    return messages_df.select(
        F.col("offset").alias("record_id"),
        F.col("key").cast("string").alias("record_key"),
        timestamp_of(F.unix_millis("timestamp")).alias("published_at"),
        F.col("value").cast("string").alias("payload"),
    )
