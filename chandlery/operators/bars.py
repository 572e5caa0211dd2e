"""Aggregation of candles into bars of longer timeframes.

Bars have the same columns as candles, so they can be rolled up again. Only measures in the input are aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.times import DAY, TIMEFRAME_MS, floor_to_period


def bar_aggregates(candles: DataFrame) -> list[Column]:
    """Return the aggregate expressions that combine a market's candles into a bar."""
    aggregates = {
        "open_price": F.min_by("open_price", "open_ms"),
        "high_price": F.max("high_price"),
        "low_price": F.min("low_price"),
        "close_price": F.max_by("close_price", "open_ms"),
        "volume": F.sum("volume"),
        "quote_volume": F.sum("quote_volume"),
        "trade_count": F.sum("trade_count"),
    }
    return [
        aggregate.alias(name)
        for name, aggregate in aggregates.items()
        if name in candles.columns
    ]


def _extent_aggregates() -> list[Column]:
    return [
        F.min("open_ms").alias("first_ms"),
        F.max("open_ms").alias("last_ms"),
        F.count("*").alias("candle_count"),
    ]


def roll_up(candles: DataFrame, interval_ms: int) -> DataFrame:
    """Aggregate candles into one bar per market and non-empty period of `interval_ms` milliseconds.

    `open_ms` is the start of the period, `candle_count` its number of candles, and `first_ms` and `last_ms` the open
    times of its first and last candle.
    """
    return (
        candles.groupBy(
            *MARKET_KEY, floor_to_period("open_ms", interval_ms).alias("period_ms")
        )
        .agg(*bar_aggregates(candles), *_extent_aggregates())
        .withColumnRenamed("period_ms", "open_ms")
    )


def overall_bar(candles: DataFrame) -> DataFrame:
    """Aggregate all candles into one bar per market, with `first_ms`, `last_ms` and `candle_count`."""
    return candles.groupBy(*MARKET_KEY).agg(
        *bar_aggregates(candles), *_extent_aggregates()
    )


def resample(candles: DataFrame, timeframes: Sequence[str]) -> DataFrame:
    """Resample candles to several timeframes in one pass, adding a `minute_count` to each bar.

    No bar crosses midnight, so candles are repartitioned by market and day before being exploded per timeframe.
    The aggregation then needs no second shuffle.
    """
    periods = [
        F.struct(
            F.lit(name).alias("timeframe"),
            floor_to_period("open_ms", TIMEFRAME_MS[name]).alias("period_ms"),
        )
        for name in timeframes
    ]
    return (
        candles.withColumn("day_ms", floor_to_period("open_ms", DAY))
        .repartition(*MARKET_KEY, "day_ms")
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*MARKET_KEY, "day_ms", "timeframe", "period_ms")
        .agg(*bar_aggregates(candles), F.count("*").alias("minute_count"))
        .withColumnRenamed("period_ms", "open_ms")
        .drop("day_ms")
    )
