"""Price movement analysis: top movers, breakouts and relative performance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.candles import (
    MARKET_KEY,
    OHLCV,
    PRICE_COLUMNS,
    open_to_close_pct,
)
from chandlery.functions.numbers import pct_change, percent
from chandlery.functions.times import DAY, HOUR, date_of
from chandlery.models.candles import daily_bars
from chandlery.operators.bars import overall_bar
from chandlery.operators.ranking import number_rows
from chandlery.research import MONTH
from chandlery.sources.history import FULL_SCOPE, Scope, open_history

# Breakout thresholds: percent distance of the close from the high or low, and volume as a multiple of its mean.
NEAR_PCT = 0.5
HIGH_VOLUME_MULTIPLE = 1.2


def top_movers(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each market's price change, range and volume over the last 24 hours, ranked by absolute percent change."""
    bars_df = overall_bar(
        open_history(spark, data_dir, scope).minutes(*OHLCV, "quote_volume", last=DAY)
    )
    changes_df = bars_df.select(
        *MARKET_KEY,
        *[
            F.col(f"{name}_price").alias(f"{name}_24h")
            for name in ("open", "close", "high", "low")
        ],
        open_to_close_pct().alias("pct_change_24h"),
        F.col("volume").alias("volume_24h"),
        F.col("quote_volume").alias("quote_volume_24h"),
    )
    return number_rows(
        changes_df,
        [F.abs("pct_change_24h").desc_nulls_last(), *MARKET_KEY],
        "mover_rank",
    )


def symbol_movers(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each symbol's 24-hour price change and quote volume in millions, aggregated across exchanges.

    Ties for the first or last candle are broken by exchange name, ascending.
    """
    markets_df = overall_bar(
        open_history(spark, data_dir, scope).minutes(
            *PRICE_COLUMNS, "quote_volume", last=DAY
        )
    )
    open_price = F.min_by("open_price", F.struct("first_ms", "exchange"))
    close_price = F.min_by("close_price", F.struct(-F.col("last_ms"), "exchange"))
    return markets_df.groupBy("symbol").agg(
        open_price.alias("open_24h"),
        close_price.alias("close_24h"),
        F.max("high_price").alias("high_24h"),
        F.min("low_price").alias("low_24h"),
        pct_change(open_price, close_price).alias("pct_change_24h"),
        (F.sum("quote_volume") / 1e6).alias("quote_vol_m"),
    )


def active_symbols(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute each market's volume and price change over the last 1, 4 and 24 hours in a single pass."""
    history = open_history(spark, data_dir, scope)

    def value_in_lookback(hours: int, column: str) -> Column:
        return F.when(F.col("open_ms") >= history.now_ms - hours * HOUR, F.col(column))

    def trailing_sum(hours: int, column: str) -> Column:
        return F.coalesce(F.sum(value_in_lookback(hours, column)), F.lit(0.0))

    def trailing_pct_change(hours: int) -> Column:
        open_ms = value_in_lookback(hours, "open_ms")
        return pct_change(
            F.min_by("open_price", open_ms), F.max_by("close_price", open_ms)
        )

    return (
        history.minutes("open_price", "close_price", "volume", "quote_volume", last=DAY)
        .groupBy(*MARKET_KEY)
        .agg(
            trailing_sum(1, "volume").alias("vol_1h"),
            trailing_sum(1, "quote_volume").alias("qvol_1h"),
            trailing_pct_change(1).alias("move_pct_1h"),
            trailing_sum(4, "volume").alias("vol_4h"),
            trailing_pct_change(4).alias("move_pct_4h"),
            trailing_sum(24, "volume").alias("vol_24h"),
            trailing_sum(24, "quote_volume").alias("qvol_24h"),
            trailing_pct_change(24).alias("move_pct_24h"),
        )
    )


def breakout_setups(candles_df: DataFrame) -> DataFrame:
    """Classify each market by its last close relative to its price range and its last daily volume versus the mean."""
    ranges_df = (
        daily_bars(candles_df)
        .groupBy(*MARKET_KEY)
        .agg(
            F.max_by("close_price", "open_ms").alias("last_close"),
            F.max("high_price").alias("high_30d"),
            F.min("low_price").alias("low_30d"),
            F.max_by("volume", "open_ms").alias("last_volume"),
            F.avg("volume").alias("mean_volume"),
        )
    )
    pct_from_high = percent(F.col("high_30d") - F.col("last_close"), "high_30d")
    pct_from_low = pct_change("low_30d", "last_close")
    is_high_volume = F.col("last_volume") > HIGH_VOLUME_MULTIPLE * F.col("mean_volume")
    setup = (
        F.when((pct_from_high < NEAR_PCT) & is_high_volume, "near_high_high_vol")
        .when(pct_from_high < NEAR_PCT, "near_high")
        .when(pct_from_low < NEAR_PCT, "near_low")
        .otherwise("mid_range")
    )
    return ranges_df.select(
        *MARKET_KEY,
        "last_close",
        "high_30d",
        "low_30d",
        pct_from_high.alias("pct_from_high"),
        pct_from_low.alias("pct_from_low"),
        F.try_divide("last_volume", "mean_volume").alias("vol_vs_avg"),
        setup.alias("setup"),
    )


def breakout_candidates(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each market's distance from its 30-day high and low, relative volume and breakout setup."""
    return breakout_setups(
        open_history(spark, data_dir, scope).minutes(*OHLCV, last=MONTH)
    )


def rebased_performance(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Rebase each market's last 30 days of daily closes to start at 100, so markets can be compared on one chart."""
    daily_df = daily_bars(
        open_history(spark, data_dir, scope).minutes("close_price", last=MONTH)
    )
    first_close = F.first("close_price").over(
        Window.partitionBy(*MARKET_KEY).orderBy("open_ms")
    )
    return daily_df.select(
        *MARKET_KEY,
        date_of("open_ms").alias("trade_date"),
        F.col("close_price").alias("day_close"),
        percent("close_price", first_close).alias("rebased"),
    )
