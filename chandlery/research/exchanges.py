"""Cross-exchange price and volume comparisons for each symbol."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.numbers import pct_change, percent
from chandlery.functions.times import HOUR, floor_to_period, timestamp_of
from chandlery.models.spreads import minute_spreads
from chandlery.operators.picking import latest_per_key
from chandlery.research import MONTH
from chandlery.sources.history import FULL_SCOPE, CandleHistory, Scope, open_history


def exchange_spread_snapshot(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each symbol's latest cross-exchange spread, with the lowest- and highest-priced exchanges."""
    return latest_per_key(
        _multi_exchange_minutes(open_history(spark, data_dir, scope)),
        ["symbol"],
        ["open_ms"],
    ).select(
        "symbol",
        timestamp_of("open_ms").alias("open_time"),
        "exchange_count",
        "low_exchange",
        "low_close",
        "high_exchange",
        "high_close",
        (F.col("high_close") - F.col("low_close")).alias("spread"),
        "spread_pct",
    )


def exchange_spread_history(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the mean and maximum cross-exchange spread per symbol and hour."""
    return (
        _multi_exchange_minutes(open_history(spark, data_dir, scope))
        .groupBy("symbol", floor_to_period("open_ms", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("shared_minutes"),
            F.max("exchange_count").alias("max_exchanges"),
            F.avg("spread_pct").alias("avg_spread_pct"),
            F.max("spread_pct").alias("max_spread_pct"),
        )
        .withColumn("hour_start", timestamp_of("hour_start"))
    )


def exchange_comparison(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute each market's premium over the cross-exchange mean close, and its share of the symbol's volume.

    Only includes minutes in the last 30 days in which the symbol has a price on at least two exchanges. Each window
    partition holds one row per exchange.
    """
    minute_window = Window.partitionBy("open_ms", "symbol")
    cross_exchange_metrics = {
        "exchange_count": F.count("*").over(minute_window),
        "premium": pct_change(F.avg("close_price").over(minute_window), "close_price"),
        "symbol_volume": F.sum("volume").over(minute_window),
    }
    return (
        open_history(spark, data_dir, scope)
        .minutes("close_price", "volume", last=MONTH)
        .where(F.col("close_price") > 0)
        .withColumns(cross_exchange_metrics)
        .where(F.col("exchange_count") > 1)
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("shared_minutes"),
            F.avg("premium").alias("avg_premium_pct"),
            F.max(F.abs("premium")).alias("max_abs_premium_pct"),
            percent(F.sum("volume"), F.sum("symbol_volume")).alias("volume_share_pct"),
        )
    )


def _multi_exchange_minutes(history: CandleHistory) -> DataFrame:
    return minute_spreads(history.minutes("close_price")).where(
        F.col("exchange_count") > 1
    )
