"""Hourly volume, with z-scores relative to each market's own history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.numbers import population_stddev, zscore
from chandlery.functions.times import HOUR, timestamp_of
from chandlery.operators.bars import roll_up

SPIKE_ZSCORE = 2


def hourly_volume_zscores(candles: DataFrame) -> DataFrame:
    """Return hourly bars with `avg_volume` and `volume_zscore`, computed over all of a market's hours with candles.

    The window runs on hourly bars rather than minute candles, so a market's partition has at most 24 rows per day.
    """
    market_window = Window.partitionBy(*MARKET_KEY)
    mean = F.avg("volume").over(market_window)
    return roll_up(candles, HOUR).withColumns(
        {
            "avg_volume": mean,
            "volume_zscore": zscore(
                "volume", mean, population_stddev("volume", market_window)
            ),
        }
    )


def volume_profile(candles: DataFrame) -> DataFrame:
    """Build the volume profile mart from minute candles."""
    return hourly_volume_zscores(candles).select(
        *MARKET_KEY,
        F.lit("1h").alias("timeframe"),
        timestamp_of("open_ms").alias("period_start"),
        F.col("volume").alias("total_volume"),
        "avg_volume",
        "volume_zscore",
        F.when(F.col("volume_zscore") > SPIKE_ZSCORE, 1)
        .otherwise(0)
        .alias("is_volume_spike"),
    )
