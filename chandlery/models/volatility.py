"""Realised volatility and average true range, per market and day."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY, true_range
from chandlery.functions.numbers import log_return, pct_change
from chandlery.functions.times import DAY, is_on_dates, timestamp_of
from chandlery.models.candles import daily_bars
from chandlery.sources.history import CandleHistory

HLC_COLUMNS = ("high_price", "low_price", "close_price")
DAILY_BAR_COLUMNS = ("open_ms", "last_ms", *HLC_COLUMNS)
_LATEST_MEASURES = ("last_ms", "realized_vol_7d", "realized_vol_30d", "avg_true_range")

# Crypto markets trade every day of the year.
TRADING_DAYS = 365
ATR_DAYS = 14


def daily_window() -> WindowSpec:
    """Return a window over daily bars, partitioned by market and ordered by time."""
    return Window.partitionBy(*MARKET_KEY).orderBy("open_ms")


def trailing_days_window(num_days: int) -> WindowSpec:
    """Return a rolling window of `num_days` bars ending at the current one. Days without candles don't count."""
    return daily_window().rowsBetween(1 - num_days, 0)


def with_volatility(daily_df: DataFrame) -> DataFrame:
    """Add `previous_close`, `log_return` and the unrounded annualised `vol_7d` and `vol_30d` to daily bars.

    Undefined returns, such as the first day's, are treated as 0. The volatilities are null on the first day.
    """
    return (
        daily_df.withColumn("previous_close", F.lag("close_price").over(daily_window()))
        .withColumn(
            "log_return",
            F.coalesce(log_return("previous_close", "close_price"), F.lit(0.0)),
        )
        .withColumns(
            {
                f"vol_{n}d": F.stddev_samp("log_return").over(trailing_days_window(n))
                * math.sqrt(TRADING_DAYS)
                for n in (7, 30)
            }
        )
        .withColumns({f"realized_vol_{n}d": F.round(f"vol_{n}d", 6) for n in (7, 30)})
    )


def daily_volatility(candles: DataFrame) -> DataFrame:
    """Return daily bars with `realized_vol_7d` and `realized_vol_30d`.

    Also adds `avg_true_range` if the input has high and low prices.
    """
    daily_df = with_volatility(daily_bars(candles))
    if "high_price" not in candles.columns:
        return daily_df
    daily_true_range = true_range(F.coalesce("previous_close", "close_price"))
    return daily_df.withColumn(
        "avg_true_range", F.avg(daily_true_range).over(trailing_days_window(ATR_DAYS))
    )


def volatility_mart(candles: DataFrame) -> DataFrame:
    """Build the volatility mart. Rows include the daily bar so that reports and incremental builds can reuse it."""
    return daily_volatility(candles).select(
        *MARKET_KEY,
        F.lit("1d").alias("timeframe"),
        timestamp_of("open_ms").alias("window_start"),
        timestamp_of(F.col("open_ms") + DAY).alias("window_end"),
        "realized_vol_7d",
        "realized_vol_30d",
        "avg_true_range",
        *DAILY_BAR_COLUMNS,
    )


def volatility_inputs(
    history: CandleHistory, measures: Sequence[str] = HLC_COLUMNS
) -> DataFrame:
    """Return the input candles for daily bars: the stored mart's row for up-to-date days, minute candles otherwise."""
    if (stale_dates := history.stale_dates("mart_volatility")) is None:
        return history.minutes(*measures)
    unchanged = history.stored("mart_volatility").where(
        ~is_on_dates("window_start", stale_dates)
    )
    changed = history.where(is_on_dates("partition_date", stale_dates)).minutes(
        *measures
    )
    return changed.union(unchanged.select(*MARKET_KEY, "last_ms", *measures))


def load_daily_volatility(
    history: CandleHistory, measures: Sequence[str] = HLC_COLUMNS
) -> DataFrame:
    """Load `daily_volatility` for a history. If it has to be computed, only `measures` are read."""
    return history.gold(
        "mart_volatility",
        lambda: daily_volatility(volatility_inputs(history, measures)),
    )


def latest_volatility(
    daily_df: DataFrame, trend_from_ms: int | None = None
) -> DataFrame:
    """Return each market's latest `daily_volatility`, with the day in `last_day_ms` and its last candle in `last_ms`.

    If `trend_from_ms` is given, also add `trend_pct`, the change from the first to the last daily close since then,
    and `is_trading`, which is true if the market has any candles in that period.
    """
    measures = [name for name in _LATEST_MEASURES if name in daily_df.columns]
    aggregates = [
        F.max("open_ms").alias("last_day_ms"),
        *[F.max_by(name, "open_ms").alias(name) for name in measures],
    ]
    if trend_from_ms is not None:
        recent_day = F.when(F.col("last_ms") >= trend_from_ms, F.col("open_ms"))
        aggregates += [
            pct_change(
                F.min_by("close_price", recent_day), F.max_by("close_price", recent_day)
            ).alias("trend_pct"),
            (F.count(recent_day) > 0).alias("is_trading"),
        ]
    return daily_df.groupBy(*MARKET_KEY).agg(*aggregates)
