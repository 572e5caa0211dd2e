"""The daily screener and asset profile reports, with one row per market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY, OHLCV, open_to_close_pct
from chandlery.functions.times import DAY, HOUR, floor_to_period
from chandlery.models.dimensions import coin_dimension, top_coin_per_ticker
from chandlery.models.volatility import (
    HLC_COLUMNS,
    latest_volatility,
    load_daily_volatility,
)
from chandlery.operators.bars import bar_aggregates, overall_bar
from chandlery.operators.joins import join_salted
from chandlery.quality.freshness import freshness_status
from chandlery.research import MONTH
from chandlery.research.movers import breakout_setups
from chandlery.research.volatility import nine_way_regime, volatility_metrics
from chandlery.research.volume import last_hour_scores
from chandlery.session import materialize
from chandlery.sources.coins import read_listings
from chandlery.sources.history import FULL_SCOPE, CandleHistory, Scope, open_history
from chandlery.sources.landing import read_landed


def screen_markets(history: CandleHistory) -> DataFrame:
    """Left join the scans on the market key. Markets missing from a scan, such as inactive ones, get nulls.

    The last 30 days of minute candles are pre-aggregated into hourly bars, with an extra split at the start of the
    last 24 hours. No bar crosses an hour or window boundary, so the scans give the same results as on minute candles.
    Volatility needs the full history, but only as daily bars, which a lake already stores.
    """
    in_last_24h = F.col("open_ms") >= history.now_ms - DAY
    candles_df = history.minutes(*OHLCV, "quote_volume", last=MONTH)
    hourly_df = materialize(
        candles_df.groupBy(
            *MARKET_KEY,
            F.struct(floor_to_period("open_ms", HOUR), in_last_24h).alias("cell"),
        )
        .agg(*bar_aggregates(candles_df), F.max("open_ms").alias("open_ms"))
        .drop("cell")
    )
    screener_df = latest_volatility(
        load_daily_volatility(history), history.now_ms - MONTH
    )
    scans = (
        overall_bar(hourly_df.where(in_last_24h)).drop("last_ms"),
        last_hour_scores(hourly_df),
        breakout_setups(hourly_df),
    )
    for scan_df in scans:
        screener_df = screener_df.join(scan_df, list(MARKET_KEY), "left")
    return screener_df.select(
        *MARKET_KEY,
        open_to_close_pct().alias("pct_change_24h"),
        F.col("quote_volume").alias("quote_volume_24h"),
        "volume_zscore",
        *volatility_metrics(),
        F.col("trend_pct").alias("trend_30d_pct"),
        F.when(F.col("is_trading"), nine_way_regime()).alias("regime"),
        "setup",
        freshness_status(history.now_ms, "last_ms").alias("freshness_status"),
    )


def daily_market_scan(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each market's price change, volume, volatility, regime, breakout setup and data freshness."""
    return screen_markets(open_history(spark, data_dir, scope))


def asset_profile(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each market's latest price, 30-day range and quote volume, with base asset metadata where available."""
    bars_df = overall_bar(
        open_history(spark, data_dir, scope).minutes(
            *HLC_COLUMNS, "quote_volume", last=MONTH
        )
    )
    markets_df = bars_df.join(
        read_landed(spark, data_dir, "markets"), list(MARKET_KEY), "left"
    )
    coins_df = top_coin_per_ticker(coin_dimension(read_listings(spark, data_dir)))
    return join_salted(
        markets_df.withColumn("ticker", F.upper("base_asset")),
        coins_df,
        ["ticker"],
        "symbol",
        "left",
    ).select(
        *MARKET_KEY,
        F.col("close_price").alias("last_close"),
        F.col("high_price").alias("high_30d"),
        F.col("low_price").alias("low_30d"),
        F.col("quote_volume").alias("quote_volume_30d"),
        "base_asset",
        "coin_id",
        "coin_name",
        "market_cap_rank",
    )
