"""Backtests of the live signal rules on historical candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY, OHLCV, candle_range
from chandlery.functions.numbers import pct_change
from chandlery.functions.times import HOUR
from chandlery.models.signals import detect_signals
from chandlery.operators.joins import join_as_of
from chandlery.sources.history import FULL_SCOPE, CandleHistory, Scope, open_history

HORIZON = HOUR


def signal_history(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return every volume-spike and large-candle signal that the stored minute candles would have triggered."""
    signals_df = detect_signals(_candles(open_history(spark, data_dir, scope)))
    return signals_df.select(
        *MARKET_KEY, "open_time", "signal_type", "signal_value", "threshold"
    )


def signal_outcomes(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate forward returns by market and signal type, from the signal's close to the last close within an hour."""
    candles_df = _candles(open_history(spark, data_dir, scope))
    signals_df = detect_signals(candles_df).select(
        *MARKET_KEY,
        "signal_type",
        "close_price",
        (F.col("open_ms") + HORIZON).alias("open_ms")
    )
    closes_df = candles_df.select(*MARKET_KEY, "open_ms", "close_price")
    outcomes_df = join_as_of(
        signals_df, closes_df, MARKET_KEY, "open_ms", HORIZON, "later"
    )
    start_price = F.col("close_price")
    end_price = F.col("later.close_price")
    forward_return = F.when(
        (start_price > 0) & (end_price > 0), pct_change(start_price, end_price)
    )
    return outcomes_df.groupBy(*MARKET_KEY, "signal_type").agg(
        F.count("*").alias("signal_count"),
        F.count(forward_return).alias("measured_count"),
        F.count_if(forward_return > 0).alias("up_count"),
        F.avg(forward_return).alias("avg_move_pct"),
        F.avg(F.abs(forward_return)).alias("avg_abs_move_pct"),
    )


def _candles(history: CandleHistory) -> DataFrame:
    candles_df = history.minutes(*OHLCV)
    return candles_df.select(
        *MARKET_KEY,
        "open_ms",
        "close_price",
        "volume",
        candle_range().alias("candle_range")
    )
