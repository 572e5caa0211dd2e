"""Data freshness and completeness checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions import ColumnOrName, as_column
from chandlery.functions.candles import MARKET_KEY, SERIES_KEY
from chandlery.functions.numbers import quantiles
from chandlery.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    date_of,
    epoch_micros,
    floor_to_period,
    period_number,
    timeframe_length,
    timestamp_of,
)
from chandlery.operators.gaps import find_minute_gaps
from chandlery.sources.history import (
    FULL_SCOPE,
    Scope,
    open_bronze_history,
    open_history,
)
from chandlery.sources.landing import read_landed

# Lag thresholds in seconds: for flagging a series as late, and for failing a symbol at the quality gate.
LATE_SECONDS, GATE_STALE_SECONDS = 300, 7_200
MIN_DAILY_CANDLES = 1_000
# Expected history length and the timeframes for which completeness is measured.
EXPECTED_HISTORY = 30 * DAY
MEASURED_TIMEFRAMES = ("1m", "1h", "1d")
# HyperLogLog sketches with 2^15 buckets estimate distinct counts with a standard error of 0.6%.
_SKETCH_BITS = 15


def seconds_since(now_ms: int, time_ms: ColumnOrName) -> Column:
    """Return the whole seconds elapsed between `time_ms` and `now_ms`."""
    return period_number(now_ms - as_column(time_ms), SECOND)


def freshness_status(now_ms: int, latest_ms: ColumnOrName) -> Column:
    """Return 'STALE' if the latest candle is older than `LATE_SECONDS`, otherwise 'OK'."""
    return F.when(seconds_since(now_ms, latest_ms) > LATE_SECONDS, "STALE").otherwise(
        "OK"
    )


def stale_symbols(minute_candles: DataFrame, now_ms: int) -> DataFrame:
    """Return symbols with no recent minute candle on any exchange. Requires `symbol` and `open_ms` columns."""
    latest_ms = F.max("open_ms")
    return (
        minute_candles.groupBy("symbol")
        .agg(
            timestamp_of(latest_ms).alias("last_open_time"),
            seconds_since(now_ms, latest_ms).alias("seconds_stale"),
        )
        .where(F.col("seconds_stale") > GATE_STALE_SECONDS)
    )


def low_coverage_symbols(df: DataFrame, recent_minute_count: ColumnOrName) -> DataFrame:
    """Return symbols with too few minute candles in the last 24 hours. Those with none are left to `stale_symbols`."""
    return (
        df.groupBy("symbol")
        .agg(F.sum(recent_minute_count).alias("candles_24h"))
        .where(F.col("candles_24h").between(1, MIN_DAILY_CANDLES - 1))
    )


def dq_freshness(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return symbols whose latest minute candle is more than two hours old. The check passes if empty."""
    history = open_history(spark, data_dir, scope)
    return stale_symbols(history.versions("1m"), history.now_ms)


def dq_row_count(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return symbols with fewer than 1000 minute candles in the last 24 hours. The check passes if empty."""
    return low_coverage_symbols(
        open_history(spark, data_dir, scope).keys("1m", last=DAY), F.lit(1)
    )


def data_health(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report the candle count, completeness against 30 days and freshness of every stored series."""
    history = open_history(spark, data_dir, scope)
    candle_count = F.count("*")
    latest_ms = F.max("open_ms")
    expected = F.when(
        F.col("timeframe").isin(*MEASURED_TIMEFRAMES),
        EXPECTED_HISTORY / timeframe_length("timeframe"),
    )
    return (
        history.keys()
        .groupBy(*SERIES_KEY)
        .agg(
            candle_count.alias("total_candles"),
            timestamp_of(F.min("open_ms")).alias("earliest"),
            timestamp_of(latest_ms).alias("latest"),
            seconds_since(history.now_ms, latest_ms).alias("seconds_since_last"),
            (candle_count * 100 / expected).alias("completeness_pct"),
            freshness_status(history.now_ms, latest_ms).alias("freshness_status"),
        )
    )


def candle_gaps(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the gaps in each market's minute history as end-exclusive ranges to backfill."""
    return find_minute_gaps(
        open_history(spark, data_dir, scope).versions("1m"), MARKET_KEY, "open_ms"
    ).select(
        *MARKET_KEY,
        timestamp_of("start_ms").alias("gap_start"),
        timestamp_of("end_ms").alias("gap_end"),
        period_number(F.col("end_ms") - F.col("start_ms"), MINUTE).alias(
            "missing_minutes"
        ),
    )


def ingest_lag_quantiles(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Summarise the lag in seconds from a minute candle's close to its first ingestion, per exchange and day."""
    first_ingested = (
        open_bronze_history(spark, data_dir, scope)
        .versions("1m")
        .groupBy(*MARKET_KEY, "open_ms")
        .agg(F.min("ingested_at").alias("ingested_at"))
    )
    lag_seconds = (
        epoch_micros("ingested_at") - (F.col("open_ms") + MINUTE) * 1_000
    ) / 1e6
    return (
        first_ingested.withColumn("lag", lag_seconds)
        .groupBy("exchange", date_of("open_ms").alias("trade_date"))
        .agg(
            F.count("*").alias("candle_count"),
            F.count_if(F.col("lag") > LATE_SECONDS).alias("late_count"),
            F.max("lag").alias("max_lag_s"),
            *quantiles("lag", (50, 95, 99), "lag_s"),
        )
    )


def distinct_trade_counts(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count rows and approximate distinct trades and markets in the raw trade feed, per exchange and hour.

    Merging HyperLogLog sketches avoids shuffling every trade ID, so monitoring the feed takes a single scan.
    """

    def estimate_distinct(*columns: str) -> Column:
        sketch = F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        # Union the sketch with itself for a deterministic result: an unmerged sketch's estimate depends on row order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return (
        read_landed(spark, data_dir, "bronze_trades")
        .where(scope.covers("trade_time"))
        .groupBy("exchange", floor_to_period("trade_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            estimate_distinct("symbol", "trade_id").alias("approx_trades"),
            estimate_distinct("symbol").alias("approx_markets"),
        )
        .withColumn("hour_start", timestamp_of("hour_start"))
    )
