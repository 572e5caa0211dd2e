"""Compaction and retention for streaming tables. Jobs are safe to run alongside streams and to rerun after a failure."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.models.signals import is_unexpired
from chandlery.operators.picking import get_max_timestamp
from chandlery.session import materialize
from chandlery.sources.lake import Lake
from chandlery.sources.landing import read_landed
from chandlery.sources.tables import StreamTable
from chandlery.streaming.consumer import consume_landed

log = logging.getLogger(__name__)

_SIGNAL_GROUP_KEY = [*MARKET_KEY, "signal_type"]


def compact_lake(lake: Lake) -> list[str]:
    """Compact each streaming table's micro-batches into a few sorted files and return the superseded directories."""
    superseded_dirs = []
    for name, table in lake.tables.items():
        if isinstance(table, StreamTable):
            log.info("%s: %d partitions compacted", name, table.compact())
            superseded_dirs += table.superseded()
    return superseded_dirs


def silver_compaction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compact the consumer's micro-batches into silver's base files and report row counts per date before and after.

    Any unprocessed landed records are consumed first.
    """
    lake = Lake(spark, lake_dir)
    consume_landed(lake, data_dir, ["candles"])

    def count_stored_rows(output_col: str) -> DataFrame:
        return (
            lake.silver_klines.read_versions()
            .groupBy("partition_date")
            .agg(F.count("*").alias(output_col))
        )

    counts_before = materialize(count_stored_rows("rows_before"))
    lake.silver_klines.compact()
    return counts_before.join(count_stored_rows("rows_after"), "partition_date")


def get_last_published_at(spark: SparkSession, data_dir: str) -> datetime:
    """Return the latest `published_at` timestamp among the landed records."""
    return get_max_timestamp(
        read_landed(spark, data_dir, "kline_records"), "published_at"
    )


def expire_signals(lake: Lake, now: datetime) -> DataFrame:
    """Rewrite the signal table without rows expired as of `now`; return `expired_count` per market and signal type."""
    signals = lake.signals.read()
    expired_counts = materialize(
        signals.where(~is_unexpired(now))
        .groupBy(*_SIGNAL_GROUP_KEY)
        .agg(F.count("*").alias("expired_count"))
    )
    if not expired_counts.isEmpty():
        lake.signals.retain(is_unexpired(now))
    return expired_counts


def signal_retention(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the seven-day signal retention as of the latest landed record, and report expired and retained counts.

    Any unprocessed landed records are consumed first.
    """
    lake = Lake(spark, lake_dir)
    consume_landed(lake, data_dir, ["signals"])
    expired_counts = expire_signals(lake, get_last_published_at(spark, data_dir))
    retained_stats = (
        lake.signals.read()
        .groupBy(*_SIGNAL_GROUP_KEY)
        .agg(
            F.count("*").alias("kept_count"),
            F.min("detected_at").alias("oldest_kept"),
            F.max("detected_at").alias("newest_kept"),
        )
    )
    return expired_counts.join(retained_stats, _SIGNAL_GROUP_KEY, "full").fillna(
        {"expired_count": 0, "kept_count": 0}
    )
