"""OHLCV bars resampled from minute candles or aggregated from trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import (
    MARKET_KEY,
    MEASURE_COLUMNS,
    OHLCV,
    SERIES_KEY,
    is_bullish,
)
from chandlery.functions.times import HOUR, TIMEFRAME_MS, timestamp_of
from chandlery.models.trades import (
    to_partial_candles,
    finalize_candles,
    merge_partial_candles,
    deduplicate_and_validate_trades,
)
from chandlery.operators.bars import resample, roll_up
from chandlery.research import MONTH
from chandlery.sources.history import FULL_SCOPE, Scope, open_history
from chandlery.sources.landing import read_landed


def hourly_bars(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return hourly bars for the last 30 days, with a bar colour for price charts."""
    minute_candles = open_history(spark, data_dir, scope).minutes(
        *OHLCV, "quote_volume", last=MONTH
    )
    return roll_up(minute_candles, HOUR).select(
        *MARKET_KEY,
        timestamp_of("open_ms").alias("hour_start"),
        *OHLCV,
        "quote_volume",
        F.when(is_bullish(), "green").otherwise("red").alias("bar_color"),
    )


def resample_candles(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Resample minute candles to every longer timeframe. Use `minute_count` to identify incomplete bars."""
    target_timeframes = [timeframe for timeframe in TIMEFRAME_MS if timeframe != "1m"]
    bars = resample(
        open_history(spark, data_dir, scope).minutes(*MEASURE_COLUMNS),
        target_timeframes,
    )
    return bars.select(
        *SERIES_KEY,
        timestamp_of("open_ms").alias("open_time"),
        *MEASURE_COLUMNS,
        "minute_count",
    )


def trades_to_candles(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate valid, deduplicated trades into minute candles, including all late-arriving trades."""
    trades = deduplicate_and_validate_trades(
        read_landed(spark, data_dir, "bronze_trades")
    ).where(scope.covers("trade_time"))
    return finalize_candles(merge_partial_candles(to_partial_candles(trades)))
