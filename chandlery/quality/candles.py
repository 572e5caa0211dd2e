"""Data quality checks for invalid candles and duplicate or conflicting versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import OHLCV, PRICE_COLUMNS, SERIES_KEY
from chandlery.functions.times import MINUTE, timestamp_of
from chandlery.sources.history import (
    FULL_SCOPE,
    Scope,
    open_bronze_history,
    open_history,
)


def rule_violations() -> dict[str, Column]:
    """Map each candle validation rule to a predicate that is true when the rule is violated."""
    return {
        "high_too_low": F.col("high_price") < F.greatest(*PRICE_COLUMNS),
        "low_too_high": F.col("low_price") > F.least(*PRICE_COLUMNS),
        "negative_volume": F.col("volume") < 0,
        "price_not_positive": F.least(*PRICE_COLUMNS) <= 0,
        "off_minute": F.col("open_ms") % MINUTE != 0,
        "close_not_after_open": F.col("close_time") <= F.col("open_time"),
    }


def dq_candle_rules(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Validate the latest version of each candle and return one row per rule violation."""
    rules = rule_violations()
    violated_rules = F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )
    return (
        open_history(spark, data_dir, scope)
        .candles()
        .where(F.greatest(*rules.values()))
        .select(
            *SERIES_KEY,
            "open_time",
            F.explode(violated_rules).alias("rule_name"),
            *OHLCV
        )
    )


def dq_duplicate_versions(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return candles with duplicate rows in bronze, flagging a conflict when their prices or volumes differ."""
    variants = (
        open_bronze_history(spark, data_dir, scope)
        .versions()
        .groupBy(*SERIES_KEY, "open_ms", *OHLCV)
        .agg(
            F.count("*").alias("copies"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
    )
    return (
        variants.groupBy(*SERIES_KEY, F.col("open_ms").alias("open_time"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variant_count"),
            (F.count("*") > 1).alias("is_conflict"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
        .where(F.col("row_count") > 1)
        .withColumn("open_time", timestamp_of("open_time"))
    )
