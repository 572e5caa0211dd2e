"""Distribution statistics for each market's minute candles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.candles import (
    MARKET_KEY,
    OHLCV,
    candle_range,
    is_bullish,
    open_to_close_pct,
    price_change_pct,
)
from chandlery.functions.numbers import population_stddev, percent, quantiles
from chandlery.research import MONTH
from chandlery.sources.history import FULL_SCOPE, Scope, open_history

BINS = 100
OUTLIER_PCT = 5
# Percentage changes have four decimal places, so this scale factor converts them to integers.
_STEPS_PER_PCT = 10_000


def candle_statistics(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Summarise the price change, range, direction and volume of each market's minute candles over the last 30 days."""
    minute_candles = open_history(spark, data_dir, scope).minutes(*OHLCV, last=MONTH)
    return (
        minute_candles.withColumn("change", price_change_pct())
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("total_candles"),
            F.avg("change").alias("avg_pct_change"),
            population_stddev("change").alias("std_pct_change"),
            F.avg(candle_range()).alias("avg_range"),
            F.max(candle_range()).alias("max_range"),
            _percent_where(is_bullish()).alias("pct_bullish"),
            F.avg("volume").alias("avg_volume"),
            F.max("volume").alias("max_volume"),
        )
    )


def bull_bear_ratio(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute each market's percentage of bullish (including flat) and bearish minute candles over the last 30 days."""
    minute_candles = open_history(spark, data_dir, scope).minutes(
        "open_price", "close_price", last=MONTH
    )
    return minute_candles.groupBy(*MARKET_KEY).agg(
        F.count("*").alias("total_candles"),
        _percent_where(is_bullish()).alias("pct_bull"),
        _percent_where(~is_bullish()).alias("pct_bear"),
    )


def return_histogram(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Bucket each market's minute returns over the last 30 days into 100 equal-width bins, excluding outliers.

    Bins span the market's min to max return. Returns are quantised to integer steps of 0.0001%, so a value on a bin
    edge always falls in the upper bin, and the min/max window processes fewer than 100,000 rows per market.
    """
    minute_candles = open_history(spark, data_dir, scope).minutes(
        "open_price", "close_price", last=MONTH
    )
    counts = (
        minute_candles.groupBy(
            *MARKET_KEY, F.rint(price_change_pct() * _STEPS_PER_PCT).alias("steps")
        )
        .count()
        .where(F.abs("steps") < OUTLIER_PCT * _STEPS_PER_PCT)
    )
    market_window = Window.partitionBy(*MARKET_KEY)
    steps = F.col("steps").cast("bigint")
    low = F.min(steps).over(market_window)
    high = F.max(steps).over(market_window)
    bin_no = F.least(
        F.call_function("div", BINS * (steps - low), F.greatest(high - low, F.lit(1))),
        F.lit(BINS - 1),
    )
    return (
        counts.withColumns(
            {
                "bin_no": bin_no.cast("int"),
                "min_pct": low / _STEPS_PER_PCT,
                "max_pct": high / _STEPS_PER_PCT,
            }
        )
        .groupBy(*MARKET_KEY, "bin_no", "min_pct", "max_pct")
        .agg(F.sum("count").alias("candle_count"))
    )


def return_quantiles(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the min, max and approximate quantiles of each market's minute returns over its full history."""
    minute_candles = open_history(spark, data_dir, scope).minutes(
        "open_price", "close_price"
    )
    return (
        minute_candles.where(F.col("open_price") != 0)
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("candle_count"),
            F.min(open_to_close_pct()).alias("min_pct"),
            F.max(open_to_close_pct()).alias("max_pct"),
            *quantiles(open_to_close_pct(), (1, 5, 50, 95, 99), "pct"),
        )
    )


def _percent_where(condition: Column) -> Column:
    return percent(F.count_if(condition), F.count("*"))
