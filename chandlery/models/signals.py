"""Volume-spike and large-candle signals, detected by comparing each candle with its market's preceding candles.

Streaming and batch jobs share these rules, so signals are defined consistently in both.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY, candle_range
from chandlery.functions.numbers import zscore
from chandlery.functions.times import (
    DAY,
    floor_to_period,
    timestamp_literal,
    timestamp_of,
)
from chandlery.operators.picking import first_per_key
from chandlery.operators.windows import SlicedWindow

RETENTION = timedelta(days=7)
HISTORY_LENGTH = 60
# Per signal: the threshold its score must exceed, and the minimum number of preceding rows required.
SPIKE_THRESHOLD, SPIKE_MIN_HISTORY = 2.5, 10
LARGE_CANDLE_THRESHOLD = 3.0
LARGE_CANDLE_MIN_HISTORY = 5


def detect_signals(candles: DataFrame) -> DataFrame:
    """Return one row per signal detected in `candles`, which must have `open_ms`, `volume` and `candle_range`.

    Keeps the input columns and adds `open_time`, `signal_type`, `signal_value`, `threshold` and `description`.
    """
    window = SlicedWindow(
        MARKET_KEY, ["open_ms"], coarse=[floor_to_period("open_ms", DAY)]
    )
    with_stats = window.with_trailing(
        candles,
        HISTORY_LENGTH,
        {
            "volume_sum": F.sum("volume"),
            "volume_spread": F.stddev_pop("volume"),
            "range_sum": F.sum("candle_range"),
        },
    ).withColumns(
        {
            f"mean_{name}": F.try_divide(f"{name}_sum", "trailing_rows")
            for name in ("volume", "range")
        }
    )
    volume_zscore = zscore("volume", "mean_volume", "volume_spread")
    range_ratio = F.when(
        F.col("mean_range") > 0, F.col("candle_range") / F.col("mean_range")
    )
    candidates = F.array(
        _signal_candidate(
            "volume_spike", volume_zscore, SPIKE_THRESHOLD, SPIKE_MIN_HISTORY
        ),
        _signal_candidate(
            "large_candle",
            range_ratio,
            LARGE_CANDLE_THRESHOLD,
            LARGE_CANDLE_MIN_HISTORY,
        ),
    )
    description = F.when(
        F.col("signal_type") == "volume_spike",
        F.format_string("Volume z-score=%.2f vol=%.0f", "score", F.rint("volume")),
    ).otherwise(
        F.format_string(
            "Range=%.4f ATR=%.4f ratio=%.2fx", "candle_range", "mean_range", "score"
        )
    )
    return (
        with_stats.select("*", F.inline(candidates))
        .where(F.col("score") > F.col("threshold"))
        .select(
            *candles.columns,
            timestamp_of("open_ms").alias("open_time"),
            "signal_type",
            F.round("score", 3).alias("signal_value"),
            "threshold",
            description.alias("description"),
        )
    )


def closed_minute_candles(updates: DataFrame) -> DataFrame:
    """Filter decoded records to closed minute candles and select the columns needed for signal detection."""
    return updates.where(F.col("is_closed") & (F.col("timeframe") == "1m")).select(
        *MARKET_KEY,
        "record_id",
        F.col("open_time").alias("open_ms"),
        "volume",
        candle_range().alias("candle_range"),
        F.col("published_at").alias("detected_at"),
    )


def drop_late_and_duplicate_candles(closed_candles: DataFrame) -> DataFrame:
    """Drop duplicate and late-arriving records, keeping those that advance their market's event time.

    Each candle's first record is kept, unless a later candle for the same market arrived before it.
    """
    deduplicated = first_per_key(
        closed_candles, ("open_ms", *MARKET_KEY), ["record_id"]
    )
    descending_window = SlicedWindow(
        MARKET_KEY, [F.desc("open_ms")], coarse=[-floor_to_period("open_ms", DAY)]
    )
    return (
        descending_window.with_earlier_min(deduplicated, "record_id", "overtaken_at")
        .where(F.isnull("overtaken_at") | (F.col("record_id") < F.col("overtaken_at")))
        .drop("overtaken_at")
    )


def is_unexpired(now: datetime) -> Column:
    """Return whether a signal is still within the retention period at `now`."""
    return F.col("detected_at") >= timestamp_literal(now - RETENTION)


def _signal_candidate(
    signal_type: str, score: Column, threshold: float, min_history: int
) -> Column:
    return F.struct(
        F.lit(signal_type).alias("signal_type"),
        F.when(F.col("trailing_rows") >= min_history, score).alias("score"),
        F.lit(threshold).alias("threshold"),
    )
