"""Volatility metrics and regime classification by volatility and trend."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.numbers import pct_change
from chandlery.functions.times import date_of, timestamp_of
from chandlery.models.volatility import latest_volatility, load_daily_volatility
from chandlery.research import MONTH
from chandlery.sources.history import FULL_SCOPE, Scope, open_history

# Annualised volatility thresholds: high and low for the nine regimes, and high for the six-way regime map.
HIGH_VOLATILITY = 0.6
LOW_VOLATILITY = 0.2
MAP_HIGH_VOLATILITY = 0.4
# Trend thresholds on the 30-day percent change: the default, and the one for low-volatility markets.
TREND_PCT, CALM_TREND_PCT = 10, 5


def volatility_metrics() -> list[Column]:
    """Return columns for 7-day and 30-day volatility in percent, their ratio and the average true range.

    A ratio above 1 means volatility is expanding.
    """
    return [
        (F.col("realized_vol_7d") * 100).alias("vol_7d_pct"),
        _vol_30d_pct(),
        F.try_divide("realized_vol_7d", "realized_vol_30d").alias("vol_ratio"),
        F.col("avg_true_range").alias("atr_14d"),
    ]


def nine_way_regime() -> Column:
    """Build a regime label from the volatility level (high, mid, low) and trend (uptrend, downtrend, sideways)."""
    volatility = F.col("realized_vol_30d")
    is_low_vol = volatility < LOW_VOLATILITY
    level = (
        F.when(volatility > HIGH_VOLATILITY, "high_vol")
        .when(is_low_vol, "low_vol")
        .otherwise("mid_vol")
    )
    return F.concat_ws(
        "_",
        level,
        _trend_direction(
            F.when(is_low_vol, CALM_TREND_PCT).otherwise(TREND_PCT), "trend"
        ),
    )


def realized_volatility_scan(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each market's latest 7-day and 30-day volatility, even if the data is stale."""
    latest_df = latest_volatility(
        load_daily_volatility(open_history(spark, data_dir, scope))
    )
    return latest_df.select(
        *MARKET_KEY,
        timestamp_of("last_day_ms").alias("as_of_date"),
        *volatility_metrics(),
    )


def volatility_timeline(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each market's daily time series of volatility and average true range, for single-asset analysis."""
    daily_df = load_daily_volatility(open_history(spark, data_dir, scope))
    return daily_df.select(
        *MARKET_KEY, date_of("open_ms").alias("trade_date"), *volatility_metrics()
    )


def regime_summary(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Classify each market that traded in the last 30 days into one of nine regimes."""
    history = open_history(spark, data_dir, scope)
    latest_df = latest_volatility(
        load_daily_volatility(history), history.now_ms - MONTH
    )
    return latest_df.where("is_trading").select(
        *MARKET_KEY,
        _vol_30d_pct(),
        F.col("trend_pct").alias("trend_30d_pct"),
        F.col("avg_true_range").alias("atr"),
        nine_way_regime().alias("regime"),
    )


def risk_return(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute each market's 30-day return and 30-day volatility."""
    history = open_history(spark, data_dir, scope)
    latest_df = latest_volatility(
        load_daily_volatility(history, ["close_price"]), history.now_ms - MONTH
    )
    return latest_df.where("is_trading").select(
        *MARKET_KEY, _vol_30d_pct(), F.col("trend_pct").alias("return_30d")
    )


def regime_map(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Classify each market into one of six regimes by its volatility and its symbol's 30-day trend across exchanges.

    The trend is rounded to one decimal before applying thresholds, so the label matches the displayed value.
    """
    history = open_history(spark, data_dir, scope)
    daily_df = load_daily_volatility(history, ["close_price"])
    is_recent = F.col("last_ms") >= history.now_ms - MONTH
    # Use the day's latest close, breaking ties by exchange name, ascending.
    day_close = F.struct(-F.col("last_ms"), "exchange", "close_price")
    markets_df = daily_df.groupBy(*MARKET_KEY).agg(
        F.max_by("realized_vol_30d", "open_ms").alias("realized_vol_30d"),
        F.min(F.when(is_recent, F.struct("open_ms", day_close.alias("close")))).alias(
            "first_day"
        ),
        F.min(F.when(is_recent, day_close)).alias("last_close"),
    )
    # Each window partition has only one row per exchange.
    symbol_window = Window.partitionBy("symbol")
    first_close = F.min("first_day").over(symbol_window)["close"]["close_price"]
    last_close = F.min("last_close").over(symbol_window)["close_price"]
    regime = F.when(
        F.col("realized_vol_30d") > MAP_HIGH_VOLATILITY,
        F.concat(F.lit("high_vol_"), _trend_direction(F.lit(TREND_PCT))),
    ).otherwise(F.concat(F.lit("low_vol_"), _trend_direction(F.lit(CALM_TREND_PCT))))
    return (
        markets_df.withColumns(
            {
                "trend_pct": F.round(pct_change(first_close, last_close), 1),
                "is_trading": last_close.isNotNull(),
            }
        )
        .where("is_trading")
        .select(*MARKET_KEY, _vol_30d_pct(), "trend_pct", regime.alias("regime"))
    )


def _vol_30d_pct() -> Column:
    return (F.col("realized_vol_30d") * 100).alias("vol_30d_pct")


def _trend_direction(threshold: Column, suffix: str = "") -> Column:
    trend = F.col("trend_pct")
    return (
        F.when(trend > threshold, f"up{suffix}")
        .when(trend < -threshold, f"down{suffix}")
        .otherwise("sideways")
    )
