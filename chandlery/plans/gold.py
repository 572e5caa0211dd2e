"""Build the gold tables, either individually or together with their data quality tests."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.times import date_of
from chandlery.models.candles import candle_facts
from chandlery.models.dimensions import coin_dimension, exchange_dimension
from chandlery.models.volatility import (
    DAILY_BAR_COLUMNS,
    HLC_COLUMNS,
    volatility_inputs,
    volatility_mart,
)
from chandlery.models.volume import volume_profile
from chandlery.plans.coins import load_coins
from chandlery.plans.silver import (
    STAGING_VIEW,
    load_candle_history,
    create_staging_view,
    upsert_new_bronze_files,
)
from chandlery.quality.model_tests import (
    MODEL_RULES,
    fails_any_test,
    count_stored_failures,
)
from chandlery.session import with_small_splits
from chandlery.sources.coins import read_listings
from chandlery.sources.history import SilverHistory
from chandlery.sources.lake import Lake
from chandlery.sources.landing import read_landed
from chandlery.sources.layouts import month_key_sql
from chandlery.sources.tables import Table
from chandlery.steps import run_concurrently

log = logging.getLogger(__name__)

PASSED = "passed"
WARNED = "warned"
FAILED = "failed"
SKIPPED = "skipped"


def build_gold(lake: Lake, strict: bool = False) -> dict[str, str]:
    """Incrementally build and test the models in dependency order, and return each model's status.

    Each model records the silver revisions it was built from, so only changed data is read and written, and the result
    matches a full rebuild. A model with a failing test is marked 'warned' and the build continues. With `strict` it is
    marked 'failed' and its downstream models are 'skipped', leaving their existing tables unchanged.
    """
    # The facts are sorted by the tasks that scan silver, so the input split size determines per-task memory use.
    history = SilverHistory(Lake(with_small_splits(lake.spark), lake.root))
    create_staging_view(lake)
    statuses = {
        STAGING_VIEW: _run_model_tests(lake, STAGING_VIEW, lake.silver_klines, strict)
    }
    writers = {
        "fact_candles": partial(_update_facts, lake, history),
        "mart_volatility": partial(_update_volatility, lake, history),
    }
    if statuses[STAGING_VIEW] == FAILED:
        statuses |= dict.fromkeys(writers, SKIPPED)
        writers = {}
    writers["dim_coin"] = partial(_update_coins, lake)

    def build(model: str) -> str:
        log.info("%s: %d rows written", model, writers[model]())
        return (
            _run_model_tests(lake, model, lake.tables[model], strict)
            if model in MODEL_RULES
            else PASSED
        )

    return statuses | dict(
        zip(
            writers,
            run_concurrently(lake.spark, *[partial(build, model) for model in writers]),
        )
    )


def gold_build(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build all models and report the row count, failed row count and control total per model and month."""
    lake = Lake(spark, lake_dir)
    run_concurrently(
        spark,
        lambda: upsert_new_bronze_files(lake, data_dir),
        lambda: load_coins(lake, data_dir),
    )
    build_gold(lake, strict)
    model_stats = (
        _monthly_model_stats(
            STAGING_VIEW, lake.silver_klines.read(), "partition_date", "volume"
        ),
        _monthly_model_stats(
            "fact_candles", lake.fact_candles.read(), "partition_date", "candle_range"
        ),
        _monthly_model_stats(
            "mart_volatility",
            lake.mart_volatility.read(),
            "window_start",
            "realized_vol_7d",
        ),
        _monthly_model_stats(
            "dim_coin", lake.dim_coin.read(), "updated_at", "market_cap_rank"
        ),
    )
    return reduce(DataFrame.union, model_stats)


def fact_candles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the candle fact table, with each candle's price change, range and direction."""
    history = load_candle_history(spark, data_dir, lake_dir)
    return _rebuild_table(
        Lake(spark, lake_dir).fact_candles,
        candle_facts(history.candles()),
        history.revisions,
    )


def mart_volatility(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily mart of annualised 7-day and 30-day volatility and 14-day average true range."""
    history = load_candle_history(spark, data_dir, lake_dir)
    daily_vol = volatility_mart(history.minutes(*HLC_COLUMNS))
    return _rebuild_table(
        Lake(spark, lake_dir).mart_volatility, daily_vol, history.revisions
    ).drop(*DAILY_BAR_COLUMNS)


def mart_volume_profile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the hourly volume mart, with z-scores and spike flags."""
    history = load_candle_history(spark, data_dir, lake_dir)
    hourly_volume = volume_profile(history.minutes("volume"))
    return _rebuild_table(
        Lake(spark, lake_dir).mart_volume_profile, hourly_volume, history.revisions
    )


def dim_coin(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the coin dimension from each coin's latest snapshot across the landing zone and silver."""
    lake = Lake(spark, lake_dir)
    listings = read_listings(spark, data_dir).unionByName(
        lake.silver_coins.read(), allowMissingColumns=True
    )
    return _rebuild_table(lake.dim_coin, coin_dimension(listings))


def dim_exchange(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the exchange dimension."""
    exchanges, markets = (
        read_landed(spark, data_dir, name) for name in ("exchanges", "markets")
    )
    return _rebuild_table(
        Lake(spark, lake_dir).dim_exchange, exchange_dimension(exchanges, markets)
    )


def _update_facts(lake: Lake, history: SilverHistory) -> int:
    """Overwrite the month partitions containing a stale date. Rows map 1:1 to silver, so no shuffle is needed."""
    write, source = lake.fact_candles.replace, history
    if (stale_dates := history.stale_dates("fact_candles")) is not None:
        stale_months = F.array(
            *[
                F.trunc(F.lit(day), "month")
                for day in {day[:-2] + "01" for day in stale_dates}
            ]
        )
        in_stale_month = F.array_contains(
            stale_months.cast("array<date>"), F.trunc("partition_date", "month")
        )
        write = lake.fact_candles.replace_partitions
        source = history.where(in_stale_month)
    return (
        0
        if stale_dates == []
        else write(
            candle_facts(source.candles()), shuffle=False, built_from=history.revisions
        )
    )


def _update_volatility(lake: Lake, history: SilverHistory) -> int:
    """Overwrite all months from the earliest stale date onward, since a late candle affects later rolling windows."""
    write = lake.mart_volatility.replace
    daily_vol = volatility_mart(volatility_inputs(history))
    if stale_dates := history.stale_dates("mart_volatility"):
        first_month = F.trunc(
            F.array_min(F.lit(stale_dates).cast("array<date>")), "month"
        )
        write = lake.mart_volatility.replace_partitions
        daily_vol = daily_vol.where(date_of("open_ms") >= first_month)
    return 0 if stale_dates == [] else write(daily_vol, built_from=history.revisions)


def _update_coins(lake: Lake) -> int:
    if (revisions := lake.silver_coins.revisions()) == lake.dim_coin.head().built_from:
        return 0
    return lake.dim_coin.replace(
        coin_dimension(lake.silver_coins.read()), built_from=revisions
    )


def _rebuild_table(
    table: Table, df: DataFrame, built_from: Mapping[str, str] | None = None
) -> DataFrame:
    table.replace(df, built_from=built_from)
    return table.read().select(*df.columns)


def _run_model_tests(lake: Lake, model: str, table: Table, strict: bool) -> str:
    failures = count_stored_failures(model, table, f"{lake.root}/commits/tests/{model}")
    for test, failed_rows in failures.items():
        log.warning("%s: %d rows fail %s", model, failed_rows, test)
    if not failures:
        return PASSED
    return FAILED if strict else WARNED


def _monthly_model_stats(
    model: str, df: DataFrame, time_col: str, control_col: str
) -> DataFrame:
    return df.groupBy(
        F.lit(model).alias("model"), F.expr(month_key_sql(time_col)).alias("month_key")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(fails_any_test(model)).alias("failed_rows"),
        F.sum(F.zeroifnull(control_col).cast("double")).alias("control_total"),
    )
