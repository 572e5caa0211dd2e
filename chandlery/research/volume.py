"""Trading volume analysis by market and time period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY, open_to_close_pct
from chandlery.functions.numbers import population_stddev, percent, zscore
from chandlery.functions.times import (
    DAY,
    HOUR,
    floor_to_period,
    period_number,
    timestamp_of,
)
from chandlery.models.volume import hourly_volume_zscores
from chandlery.operators.bars import overall_bar, roll_up
from chandlery.operators.joins import join_salted
from chandlery.research import MONTH, WEEK
from chandlery.session import materialize
from chandlery.sources.history import FULL_SCOPE, Scope, open_history

# Thresholds for each divergence type: a multiple of the mean absolute price change, and a volume z-score.
SMALL_MOVE, HEAVY_VOLUME = 0.3, 1.5
LARGE_MOVE, THIN_VOLUME = 2.0, -0.5


def last_hour_scores(candles_df: DataFrame) -> DataFrame:
    """Compute the z-score of each market's latest hourly volume relative to all of its hourly volumes."""
    last_volume = F.max_by("volume", "open_ms")
    return (
        roll_up(candles_df, HOUR)
        .groupBy(*MARKET_KEY)
        .agg(
            timestamp_of(F.max("open_ms")).alias("last_hour"),
            last_volume.alias("last_hour_vol"),
            F.max_by("quote_volume", "open_ms").alias("last_hour_quote_vol"),
            F.avg("volume").alias("avg_hourly_vol"),
            zscore(last_volume, F.avg("volume"), population_stddev("volume")).alias(
                "volume_zscore"
            ),
        )
    )


def unusual_volume(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compare each market's latest hourly volume with its 30-day baseline."""
    return last_hour_scores(
        open_history(spark, data_dir, scope).minutes(
            "volume", "quote_volume", last=MONTH
        )
    )


def price_volume_divergence(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find hours in the last week with a small price change on high volume, or a large change on low volume."""
    hourly_df = hourly_volume_zscores(
        open_history(spark, data_dir, scope).minutes(
            "open_price", "close_price", "volume", last=WEEK
        )
    )
    abs_change = F.abs(open_to_close_pct())
    vol_zscore = F.col("volume_zscore")
    avg_change = F.avg(abs_change).over(Window.partitionBy(*MARKET_KEY))
    divergence = F.when(
        (abs_change < SMALL_MOVE * avg_change) & (vol_zscore > HEAVY_VOLUME),
        "high_vol_low_move",
    ).when(
        (abs_change > LARGE_MOVE * avg_change) & (vol_zscore < THIN_VOLUME),
        "high_move_low_vol",
    )
    return hourly_df.select(
        *MARKET_KEY,
        timestamp_of("open_ms").alias("hour_start"),
        open_to_close_pct().alias("price_move_pct"),
        "volume",
        vol_zscore.alias("vol_zscore"),
        avg_change.alias("avg_move_pct"),
        divergence.alias("divergence_type"),
    ).where(F.isnotnull("divergence_type"))


def hourly_quote_volume(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each symbol's hourly quote volume in millions over the last 24 hours, summed across exchanges."""
    return (
        open_history(spark, data_dir, scope)
        .minutes("quote_volume", last=DAY)
        .groupBy("symbol", floor_to_period("open_ms", HOUR).alias("hour_start"))
        .agg((F.sum("quote_volume") / 1e6).alias("quote_vol_m"))
        .withColumn("hour_start", timestamp_of("hour_start"))
    )


def intraday_volume_profile(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each market's mean quote volume by UTC hour of day over the last 30 days, excluding hours with no data."""
    hourly_df = roll_up(
        open_history(spark, data_dir, scope).minutes("quote_volume", last=MONTH), HOUR
    )
    hour_of_day = F.pmod(period_number("open_ms", HOUR), F.lit(24)).cast("int")
    return hourly_df.groupBy(*MARKET_KEY, hour_of_day.alias("hour_of_day")).agg(
        F.count("*").alias("day_count"), F.avg("quote_volume").alias("avg_hourly_vol")
    )


def volume_share(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each market's share of its exchange's 30-day quote volume. Quote currencies aren't converted."""
    markets_df = materialize(
        overall_bar(
            open_history(spark, data_dir, scope).minutes("quote_volume", last=MONTH)
        )
    )
    exchange_totals_df = markets_df.groupBy("exchange").agg(
        F.sum("quote_volume").alias("exchange_total")
    )
    return join_salted(markets_df, exchange_totals_df, ["exchange"], "symbol").select(
        *MARKET_KEY,
        (F.col("quote_volume") / 1e6).alias("total_vol_m"),
        percent("quote_volume", "exchange_total").alias("vol_share_pct"),
    )
