"""Candle tables: silver, the live table, the fact table and daily bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.candles import (
    CANDLE_COLUMNS,
    MARKET_KEY,
    candle_range,
    is_bullish,
    price_change_pct,
)
from chandlery.functions.times import DAY, date_of, timestamp_of
from chandlery.operators.bars import roll_up
from chandlery.operators.picking import latest_per_key
from chandlery.sources.history import cast_bronze_to_silver

DAILY_COLUMN_NAMES = {
    "open_price": "day_open",
    "high_price": "day_high",
    "low_price": "day_low",
    "close_price": "day_close",
    "volume": "day_volume",
    "quote_volume": "day_quote_volume",
    "trade_count": "day_trade_count",
}


def to_silver(bronze: DataFrame, origin: str | Column) -> DataFrame:
    """Cast bronze rows to the silver schema and record their load type in `origin`."""
    return cast_bronze_to_silver(bronze).withColumn("origin", F.lit(origin))


def to_live(updates: DataFrame) -> DataFrame:
    """Convert decoded records to the live table schema."""
    typed = updates.withColumns(
        {name: timestamp_of(name) for name in ("open_time", "close_time")}
    )
    return typed.withColumnRenamed("published_at", "updated_at")


def latest_minute_candles(live: DataFrame) -> DataFrame:
    """Return the latest update of each market's newest minute candle, ignoring late updates to older candles."""
    return latest_per_key(
        live.where(F.col("timeframe") == "1m"), MARKET_KEY, ["open_time", "record_id"]
    )


def candle_facts(candles: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute each candle's price change, range and direction. Invalid candles are kept; quality checks report them."""
    return candles.select(
        *CANDLE_COLUMNS,
        (F.col("close_price") - F.col("open_price")).alias("price_change"),
        price_change_pct().alias("price_change_pct"),
        candle_range().alias("candle_range"),
        is_bullish().cast("int").alias("is_bullish"),
        date_of("open_ms").alias("partition_date"),
        *extra_columns,
    )


def daily_bars(minute_candles: DataFrame) -> DataFrame:
    """Aggregate minute candles into one bar per market and UTC day that has data.

    Rolling metrics are computed on these bars. A market has one per day regardless of its candle count, so the size
    of a per-market window is bounded by the number of days.
    """
    return roll_up(minute_candles, DAY)
