"""Dashboard datasets built from daily candle history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY, MEASURE_COLUMNS, open_to_close_pct
from chandlery.functions.times import date_of
from chandlery.models.candles import DAILY_COLUMN_NAMES, daily_bars
from chandlery.models.regimes import current_regimes
from chandlery.models.volatility import load_daily_volatility
from chandlery.operators.picking import top_rows
from chandlery.operators.ranking import median_per_key, number_rows
from chandlery.sources.history import FULL_SCOPE, Scope, open_history

DAILY_VIEW = "v_daily_klines"
REGIME_TABLE_ROWS = 50


def daily_klines(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return daily bars for the full history and register them as the temp view `v_daily_klines`."""
    daily_df = daily_bars(
        open_history(spark, data_dir, scope).minutes(*MEASURE_COLUMNS)
    )
    klines_df = daily_df.select(
        *MARKET_KEY, date_of("open_ms").alias("trade_date"), *MEASURE_COLUMNS
    ).withColumnsRenamed(DAILY_COLUMN_NAMES)
    klines_df.createOrReplaceTempView(DAILY_VIEW)
    return klines_df


def dash_price_volume(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the average close and total volume across exchanges per symbol and day."""
    daily_df = daily_bars(
        open_history(spark, data_dir, scope).minutes("close_price", "volume")
    )
    return daily_df.groupBy("symbol", date_of("open_ms").alias("trade_date")).agg(
        F.count("*").alias("exchange_count"),
        F.avg("close_price").alias("avg_day_close"),
        F.sum("volume").alias("total_day_volume"),
    )


def dash_volatility(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the 7-day and 30-day realized volatility per symbol and day, averaged across exchanges."""
    volatility_df = load_daily_volatility(
        open_history(spark, data_dir, scope), ["close_price"]
    )
    return volatility_df.groupBy("symbol", date_of("open_ms").alias("trade_date")).agg(
        F.count("*").alias("exchange_count"),
        F.avg("realized_vol_7d").alias("avg_vol_7d"),
        F.avg("realized_vol_30d").alias("avg_vol_30d"),
    )


def dash_regime_table(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the 50 latest daily regime records across markets."""
    history = open_history(spark, data_dir, scope)
    regimes_df = current_regimes(history)
    latest_df = top_rows(
        regimes_df, [F.desc("trade_date"), "symbol", "exchange"], REGIME_TABLE_ROWS
    )
    return latest_df.select(
        *MARKET_KEY, "trade_date", "place", "regime", "realized_vol_7d", "atr_14"
    )


def market_overview(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return daily market breadth per exchange: advance/decline counts, exact median return and top movers."""
    daily_df = daily_bars(
        open_history(spark, data_dir, scope).minutes("open_price", "close_price")
    )
    returns_df = daily_df.where(F.col("open_price") > 0).select(
        *MARKET_KEY,
        date_of("open_ms").alias("trade_date"),
        open_to_close_pct().alias("move"),
    )
    group_keys = ["exchange", "trade_date"]
    numbered_df = number_rows(returns_df, [*group_keys, "move", "symbol"], "number")
    breadth_df = numbered_df.groupBy(*group_keys).agg(
        F.count("*").alias("market_count"),
        F.count_if(F.col("move") > 0).alias("rising_count"),
        F.count_if(F.col("move") < 0).alias("falling_count"),
        F.min_by("symbol", F.struct(-F.col("move"), "symbol")).alias("best_symbol"),
        F.max("move").alias("best_move_pct"),
        F.min_by("symbol", F.struct("move", "symbol")).alias("worst_symbol"),
        F.min("move").alias("worst_move_pct"),
    )
    medians_df = median_per_key(
        numbered_df, group_keys, "move", "number", "median_move_pct"
    )
    return breadth_df.join(medians_df, group_keys).select(
        *group_keys,
        "market_count",
        "rising_count",
        "falling_count",
        "median_move_pct",
        "best_symbol",
        "best_move_pct",
        "worst_symbol",
        "worst_move_pct",
    )
