"""Merge batch backfill and streaming writes into one silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import OHLCV, SERIES_KEY
from chandlery.plans.backfill import load_history
from chandlery.sources.lake import Lake
from chandlery.steps import run_concurrently
from chandlery.streaming.consumer import consume_landed


def compare_batch_and_stream(bronze: DataFrame) -> DataFrame:
    """Flag whether each candle's latest backfilled and latest streamed versions match; null if either is missing."""
    ohlcv = F.struct(*OHLCV)
    backfilled = F.max_by(
        ohlcv, F.when(F.isnotnull("source_file"), F.col("ingested_at"))
    )
    streamed = F.max_by(ohlcv, "record_id")
    by_candle = bronze.groupBy(F.col("open_time").alias("open_ms"), *SERIES_KEY)
    return by_candle.agg((backfilled == streamed).alias("sources_agree"))


def batch_stream_converge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the backfill and consumer concurrently, and return silver with each candle's origin and `sources_agree`.

    The most recently ingested version wins, with ties going to the stream, so the result is independent of write order.
    """
    lake = Lake(spark, lake_dir)
    run_concurrently(
        spark,
        lambda: load_history(lake, data_dir),
        lambda: consume_landed(lake, data_dir, ["candles"]),
    )
    return (
        lake.silver_klines.read()
        .join(
            compare_batch_and_stream(lake.bronze_klines.read()),
            ["open_ms", *SERIES_KEY],
            "left",
        )
        .select(
            *SERIES_KEY,
            "open_time",
            *OHLCV,
            "quote_volume",
            "ingested_at",
            "origin",
            "sources_agree"
        )
    )
