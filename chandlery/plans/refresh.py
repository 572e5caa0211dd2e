"""End-to-end pipelines from the landing zone to gold: the initial load and the six-hourly refresh."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.symbols import base_ticker
from chandlery.operators.joins import join_salted
from chandlery.plans.backfill import load_new_pages
from chandlery.plans.coins import load_coins
from chandlery.plans.gold import build_gold
from chandlery.plans.regimes import update_regimes
from chandlery.plans.silver import upsert_new_bronze_files
from chandlery.sources.history import SilverHistory
from chandlery.sources.lake import Lake
from chandlery.sources.pages import ALL_PAGES
from chandlery.steps import DEFAULT_RETRY, Retry, run_concurrently

log = logging.getLogger(__name__)

_VOLATILITY_COLUMNS = ("realized_vol_7d", "realized_vol_30d", "avg_true_range")


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    retry: Retry = DEFAULT_RETRY,
) -> DataFrame:
    """Load newly landed candles and coin listings, then update gold if both loads succeed.

    Each step is attempted up to three times by default, and only processes the partitions affected by the new files.
    Returns a per-market summary of the gold tables.
    """
    lake = Lake(spark, lake_dir)

    def load_candles() -> None:
        upsert_new_bronze_files(lake, data_dir)
        load_new_pages(lake, data_dir)

    run_concurrently(
        spark,
        lambda: retry.run("candle load", load_candles),
        lambda: retry.run("coin load", lambda: load_coins(lake, data_dir)),
    )
    retry.run("gold build", lambda: build_gold(lake))
    return summarize_gold_by_market(lake).select(
        *MARKET_KEY,
        "candle_count",
        "last_open_time",
        "last_close",
        *_VOLATILITY_COLUMNS,
        "coin_count"
    )


def initial_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Bootstrap an empty lake: load all fetched history and coin listings, build gold, then compute regimes.

    The lake is usable without coins or regimes, so failures in those steps are only logged. Returns a per-market
    summary of the new tables.
    """
    lake = Lake(spark, lake_dir)
    lake.create_tables()
    run_concurrently(
        spark,
        lambda: load_new_pages(lake, data_dir, ALL_PAGES),
        lambda: _run_optional_step("coin load", lambda: load_coins(lake, data_dir)),
    )
    build_gold(lake)
    _run_optional_step("regime job", lambda: update_regimes(lake, SilverHistory(lake)))
    regimes = (
        lake.mart_market_regime.read()
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("regime_days"),
            F.max_by("regime", "trade_date").alias("regime"),
        )
    )
    summary = (
        summarize_gold_by_market(lake)
        .join(regimes, list(MARKET_KEY), "left")
        .fillna({"regime_days": 0})
    )
    return summary.select(
        *MARKET_KEY,
        "candle_count",
        "day_count",
        "realized_vol_30d",
        "regime_days",
        "regime",
        "coin_count"
    )


def summarize_gold_by_market(lake: Lake) -> DataFrame:
    """Summarize gold for each market with minute candles, including the number of coins matching its base ticker."""
    minute_candles = lake.fact_candles.read(F.col("timeframe") == "1m")
    candle_stats = minute_candles.groupBy(*MARKET_KEY).agg(
        F.count("*").alias("candle_count"),
        F.max("open_time").alias("last_open_time"),
        F.max_by("close_price", "open_time").alias("last_close"),
    )
    volatility = (
        lake.mart_volatility.read()
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("day_count"),
            *[
                F.max_by(name, "window_start").alias(name)
                for name in _VOLATILITY_COLUMNS
            ]
        )
    )
    coin_counts = (
        lake.dim_coin.read()
        .groupBy(F.col("symbol").alias("ticker"))
        .agg(F.count("*").alias("coin_count"))
    )
    markets = candle_stats.join(volatility, list(MARKET_KEY), "left").withColumn(
        "ticker", base_ticker("symbol")
    )
    return join_salted(markets, coin_counts, ["ticker"], "symbol", "left").fillna(
        {"coin_count": 0}
    )


def _run_optional_step(name: str, step: Callable[[], object]) -> None:
    try:
        step()
    except Exception as error:
        log.warning("%s failed, going on without it: %s", name, error)
