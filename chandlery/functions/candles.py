"""Candle column names and expressions for candlestick metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chandlery.functions.numbers import pct_change

MARKET_KEY = ("exchange", "symbol")
SERIES_KEY = (*MARKET_KEY, "timeframe")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*PRICE_COLUMNS, "volume")
MEASURE_COLUMNS = (*OHLCV, "quote_volume", "trade_count")
CANDLE_COLUMNS = (*SERIES_KEY, "open_time", "close_time", *MEASURE_COLUMNS)


def open_to_close_pct() -> Column:
    """Return the percentage change from open to close, or null if the open is 0."""
    return pct_change("open_price", "close_price")


def price_change_pct() -> Column:
    """Return the open-to-close percentage change rounded to four decimals, as stored in the fact table."""
    return F.round(open_to_close_pct(), 4)


def candle_range() -> Column:
    """Return high minus low, which can be negative for an invalid candle."""
    return F.col("high_price") - F.col("low_price")


def is_bullish() -> Column:
    """Return whether the candle closed at or above its open."""
    return F.col("close_price") >= F.col("open_price")


def body_size() -> Column:
    """Return the absolute difference between open and close."""
    return F.abs(F.col("close_price") - F.col("open_price"))


def upper_wick() -> Column:
    """Return the distance from the top of the candle body to the high."""
    return F.col("high_price") - F.greatest("open_price", "close_price")


def lower_wick() -> Column:
    """Return the distance from the bottom of the candle body to the low."""
    return F.least("open_price", "close_price") - F.col("low_price")


def true_range(previous_close: Column) -> Column:
    """Return the range including any gap from `previous_close`, or high minus low if `previous_close` is null."""
    return F.greatest(
        candle_range(),
        F.abs(F.col("high_price") - previous_close),
        F.abs(F.col("low_price") - previous_close),
    )
