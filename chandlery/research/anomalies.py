"""Anomaly detection for minute candles and hourly volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import (
    MARKET_KEY,
    OHLCV,
    PRICE_COLUMNS,
    body_size,
    candle_range,
    is_bullish,
    lower_wick,
    upper_wick,
)
from chandlery.functions.numbers import population_stddev, zscore
from chandlery.functions.times import DAY, timestamp_of
from chandlery.models.volume import SPIKE_ZSCORE, hourly_volume_zscores
from chandlery.operators.joins import join_salted
from chandlery.research import MONTH, WEEK
from chandlery.sources.history import FULL_SCOPE, CandleHistory, Scope, open_history

WIDE_RANGE_ZSCORE = 3
LONG_WICK_RATIO = 2
TOP_N = 50


def wide_ranges(history: CandleHistory) -> DataFrame:
    """Return the last day's candles with a range far above the market's 7-day mean; `score` is the z-score."""
    baseline = (
        history.minutes("high_price", "low_price", last=WEEK)
        .groupBy(*MARKET_KEY)
        .agg(
            F.avg(candle_range()).alias("mean"),
            population_stddev(candle_range()).alias("spread"),
        )
    )
    return (
        join_salted(
            history.minutes(*PRICE_COLUMNS, last=DAY), baseline, MARKET_KEY, "open_ms"
        )
        .withColumn("score", zscore(candle_range(), "mean", "spread"))
        .where(F.col("score") > WIDE_RANGE_ZSCORE)
    )


def long_wicks(history: CandleHistory) -> DataFrame:
    """Return the last day's long-wick candles; `score` is the ratio of the longer wick to the body."""
    return (
        history.minutes(*PRICE_COLUMNS, last=DAY)
        .withColumn(
            "score", F.try_divide(F.greatest(upper_wick(), lower_wick()), body_size())
        )
        .where(F.col("score") > LONG_WICK_RATIO)
    )


def volume_spikes(history: CandleHistory) -> DataFrame:
    """Return hours starting in the last day with volume far above the 30-day baseline; `score` is the z-score."""
    return (
        hourly_volume_zscores(history.minutes("volume", last=MONTH))
        .withColumnRenamed("volume_zscore", "score")
        .where(
            (F.col("open_ms") >= history.now_ms - DAY) & (F.col("score") > SPIKE_ZSCORE)
        )
    )


def intraday_range_anomalies(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the last day's top 50 wide-range minute candles by per-market range z-score."""
    return _top_by_score(
        wide_ranges(
            open_history(spark, data_dir, scope).settled(*PRICE_COLUMNS, last=WEEK)
        ),
        candle_range().alias("candle_range"),
        F.col("score").alias("range_zscore"),
        is_bullish().cast("int").alias("is_bullish"),
    )


def long_wick_scan(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the last day's top 50 long-wick minute candles by wick-to-body ratio, a sign of price rejection."""
    return _top_by_score(
        long_wicks(open_history(spark, data_dir, scope)),
        body_size().alias("body"),
        upper_wick().alias("upper_wick"),
        lower_wick().alias("lower_wick"),
        F.try_divide(upper_wick(), body_size()).alias("upper_wick_ratio"),
        F.try_divide(lower_wick(), body_size()).alias("lower_wick_ratio"),
        F.when(is_bullish(), "bullish").otherwise("bearish").alias("candle_dir"),
    )


def anomaly_feed(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Combine the last day's volume, range and wick anomalies into one feed."""
    history = open_history(spark, data_dir, scope).settled(*OHLCV, last=MONTH)

    def to_events(anomaly_type: str, anomalies: DataFrame) -> DataFrame:
        return anomalies.select(
            *MARKET_KEY,
            F.lit(anomaly_type).alias("anomaly_type"),
            timestamp_of("open_ms").alias("event_time"),
            "score"
        )

    return (
        to_events("unusual_volume", volume_spikes(history))
        .union(to_events("wide_range", wide_ranges(history)))
        .union(to_events("long_wick", long_wicks(history)))
    )


def _top_by_score(candles: DataFrame, *metrics: Column) -> DataFrame:
    top_candles = candles.orderBy(F.desc("score"), *MARKET_KEY, "open_ms").limit(TOP_N)
    return top_candles.select(
        *MARKET_KEY,
        timestamp_of("open_ms").alias("open_time"),
        *PRICE_COLUMNS,
        *metrics
    )
