"""One-minute candles and activity metrics computed from individual trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.numbers import zscore
from chandlery.functions.times import HOUR, MINUTE, floor_to_period, timestamp_of
from chandlery.models.signals import HISTORY_LENGTH, SPIKE_MIN_HISTORY, SPIKE_THRESHOLD
from chandlery.operators.picking import first_per_key
from chandlery.operators.windows import SLICE_COLUMN, SlicedWindow, overlapping_slices

TRADE_KEY = ("trade_id", *MARKET_KEY)
ARRIVAL_ORDER = ("ingested_at", "trade_time", "trade_id")

# Burst thresholds: minimum trades in the minute and in the prior hour, and the multiple of that hour's rate to exceed.
BURST_MIN_TRADES = 5
BURST_MIN_PRIOR = 10
BURST_MULTIPLE = 3


def is_valid_trade() -> Column:
    """Return a predicate that matches trades with a positive price and quantity."""
    return (F.col("price") > 0) & (F.col("quantity") > 0)


def deduplicate_and_validate_trades(raw_trades: DataFrame) -> DataFrame:
    """Keep the earliest ingested record of each trade, then drop those that are invalid."""
    return first_per_key(raw_trades, TRADE_KEY, ["ingested_at"]).where(is_valid_trade())


def to_partial_candles(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each trade to a partial candle for `merge_partial_candles`, passing `extra_cols` through."""
    sortable_trade = F.struct("trade_time", "trade_id", "price")
    return trades.select(
        *MARKET_KEY,
        floor_to_period("trade_time", MINUTE).alias("open_ms"),
        sortable_trade.alias("first_trade"),
        sortable_trade.alias("last_trade"),
        F.col("price").alias("high_price"),
        F.col("price").alias("low_price"),
        F.col("quantity").alias("volume"),
        (F.col("price") * F.col("quantity")).alias("quote_volume"),
        F.lit(1).cast("bigint").alias("trade_count"),
        F.when(F.col("is_buyer_maker") == 0, F.col("quantity"))
        .otherwise(0.0)
        .alias("taker_buy_volume"),
        *extra_cols,
    )


def merge_partial_candles(partial_candles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate partial candles by market and minute, adding `extra_aggs`. The result can be merged again."""
    return partial_candles.groupBy("open_ms", *MARKET_KEY).agg(
        *[F.min(name).alias(name) for name in ("first_trade", "low_price")],
        *[F.max(name).alias(name) for name in ("last_trade", "high_price")],
        *[
            F.sum(name).alias(name)
            for name in ("volume", "quote_volume", "trade_count", "taker_buy_volume")
        ],
        *extra_aggs,
    )


def finalize_candles(merged: DataFrame) -> DataFrame:
    """Convert merged partial candles to the final candle schema."""
    return merged.select(
        *MARKET_KEY,
        timestamp_of("open_ms").alias("open_time"),
        timestamp_of(F.col("open_ms") + MINUTE - 1).alias("close_time"),
        F.col("first_trade.price").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last_trade.price").alias("close_price"),
        "volume",
        "quote_volume",
        "trade_count",
        "taker_buy_volume",
    )


def large_trades(trades: DataFrame) -> DataFrame:
    """Return trades that are unusually large versus the market's prior arrivals, with `avg_quantity` and `zscore`."""
    # A bulk load can give any number of trades the same ingestion time, so also slice by trade minute to avoid skew.
    slice_levels = [
        floor_to_period("ingested_ms", HOUR),
        F.struct("ingested_at", floor_to_period("trade_time", MINUTE)),
    ]
    arrival_window = SlicedWindow(MARKET_KEY, ARRIVAL_ORDER, slice_levels)
    with_stats = arrival_window.with_trailing(
        trades,
        HISTORY_LENGTH,
        {"avg_quantity": F.avg("quantity"), "spread": F.stddev_pop("quantity")},
    )
    return with_stats.withColumn(
        "zscore", zscore("quantity", "avg_quantity", "spread")
    ).where(
        (F.col("trailing_rows") >= SPIKE_MIN_HISTORY)
        & (F.col("zscore") > SPIKE_THRESHOLD)
    )


def flag_trade_bursts(minute_counts: DataFrame) -> DataFrame:
    """Add `prior_count` (trades in the preceding hour), `rate_ratio` and `is_burst` to per-minute trade counts.

    No bursts are flagged in the first hour after a market's `first_ms`, since there is no full hour of baseline yet.
    """
    prior_hour_window = (
        Window.partitionBy(SLICE_COLUMN, *MARKET_KEY)
        .orderBy("open_ms")
        .rangeBetween(-HOUR, -MINUTE)
    )
    hourly_rate = F.col("trade_count") * (HOUR // MINUTE)
    is_burst = (
        (F.col("trade_count") >= BURST_MIN_TRADES)
        & (F.col("prior_count") >= BURST_MIN_PRIOR)
        & (hourly_rate > BURST_MULTIPLE * F.col("prior_count"))
        & (F.col("open_ms") >= F.col("first_ms") + HOUR)
    )
    return (
        overlapping_slices(minute_counts, "open_ms", HOUR)
        .withColumn(
            "prior_count", F.zeroifnull(F.sum("trade_count").over(prior_hour_window))
        )
        .where(~F.col("is_lead_in"))
        .select(
            *minute_counts.columns,
            "prior_count",
            F.try_divide(hourly_rate, "prior_count").alias("rate_ratio"),
            is_burst.alias("is_burst"),
        )
    )
