"""Publish candle updates from WebSocket messages to the candle topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chandlery.functions.times import parse_iso
from chandlery.sources.lake import Lake
from chandlery.sources.landing import stream_landed
from chandlery.sources.letters import (
    JSON_DECODE_ERROR,
    KLINE_TOPIC,
    SCHEMA_VALIDATION_ERROR,
    to_dead_letters,
)
from chandlery.sources.messages import decode_messages
from chandlery.sources.records import (
    RECORD_FIELDS,
    decode_records,
    record_key,
    record_payload,
)
from chandlery.sources.topics import FolderTopic, Topic
from chandlery.steps import run_concurrently
from chandlery.streaming.runtime import Batch, start_stream

log = logging.getLogger(__name__)


def lake_topic(lake: Lake) -> FolderTopic:
    """Return the candle topic, backed by a directory in the lake."""
    return FolderTopic(f"{lake.root}/topics/{KLINE_TOPIC}")


def start_publisher(
    messages: DataFrame, lake: Lake, topic: Topic, every: str | None = None
) -> StreamingQuery:
    """Publish valid candle updates as keyed records and route invalid messages to the dead-letter table.

    Live prices take priority over dead letters, so a failed dead-letter write is logged and the stream continues.
    """

    def write_dead_letters(batch: Batch, rejected: DataFrame) -> None:
        dead_letters = to_dead_letters(
            rejected,
            letter_id="message_id",
            reason="reason",
            error="problem",
            raw="body",
            time="received_at",
        )
        try:
            batch.store(lake.dead_letters, dead_letters)
        except Exception as error:
            log.error("the dead letters of batch %d are lost: %s", batch.number, error)

    def publish_batch(batch: Batch) -> None:
        decoded = batch.cached(decode_messages(batch.rows))
        records = decoded.where(F.isnull("reason")).select(
            F.col("message_id").alias("record_id"),
            record_key().alias("record_key"),
            F.col("received_at").alias("published_at"),
            record_payload().alias("payload"),
        )
        run_concurrently(
            lake.spark,
            lambda: topic.publish(records, batch.load_id),
            lambda: write_dead_letters(batch, decoded.where(F.isnotnull("reason"))),
        )

    return start_stream(messages, lake, "publisher", publish_batch, every)


def stream_kline_publish(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the landed WebSocket messages to the lake's topic and return its decoded records."""
    lake = _publish_landed(spark, data_dir, lake_dir)
    return decode_records(lake_topic(lake).read(spark)).select(
        F.col("record_id").alias("message_id"),
        "record_key",
        *[field.column for field in RECORD_FIELDS],
    )


def stream_dead_letters(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the landed WebSocket messages and return the dead letters for rejected messages."""
    dead_letters = _publish_landed(spark, data_dir, lake_dir).dead_letters.read(
        (F.col("topic") == KLINE_TOPIC)
        & F.col("reason").isin(JSON_DECODE_ERROR, SCHEMA_VALIDATION_ERROR)
    )
    return dead_letters.select(
        F.col("letter_id").alias("message_id"),
        "reason",
        "error_text",
        "raw_b64",
        "topic",
        parse_iso("ts_utc").alias("received_at"),
    )


def _publish_landed(spark: SparkSession, data_dir: str, lake_dir: str | None) -> Lake:
    lake = Lake(spark, lake_dir)
    start_publisher(
        stream_landed(spark, data_dir, "ws_messages"), lake, lake_topic(lake)
    ).awaitTermination()
    return lake
