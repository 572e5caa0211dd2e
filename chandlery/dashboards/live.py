"""Dashboard datasets of the latest prices and signals, read from the lake's live tables or from landed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.times import timestamp_literal
from chandlery.models.candles import latest_minute_candles, to_live
from chandlery.models.signals import (
    drop_late_and_duplicate_candles,
    closed_minute_candles,
    detect_signals,
    is_unexpired,
)
from chandlery.operators.picking import get_max_timestamp, top_rows
from chandlery.session import materialize
from chandlery.sources.history import FULL_SCOPE, Scope
from chandlery.sources.lake import Lake
from chandlery.sources.landing import read_landed
from chandlery.sources.records import valid_updates

LIVE_PRICE_ROWS = 20
SIGNAL_FEED_ROWS = 100


def dash_live_prices(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the latest minute candle for each of the 20 most recently updated markets.

    The lake stores the latest candle per market, so only as-of queries need to scan all candle updates.
    """
    if scope.lake_dir:
        lake = Lake(spark, scope.lake_dir)
        updates_df = (
            lake.live_klines if scope.as_of else lake.live_prices
        ).read_versions()
    else:
        updates_df = to_live(
            valid_updates(read_landed(spark, data_dir, "kline_records"))
        )
    return (
        latest_minute_candles(_filter_to_scope(updates_df, "updated_at", scope))
        .orderBy(F.desc("updated_at"), *MARKET_KEY)
        .limit(LIVE_PRICE_ROWS)
        .select(
            *MARKET_KEY,
            "open_time",
            "close_price",
            "high_price",
            "low_price",
            "volume",
            "updated_at"
        )
    )


def dash_signal_feed(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the 100 latest unexpired signals as of `scope.as_of`, defaulting to the last record's publish time."""
    if scope.lake_dir:
        lake = Lake(spark, scope.lake_dir)
        as_of = scope.as_of or get_max_timestamp(
            lake.live_klines.last_partition(), "updated_at"
        )
        signals_df = lake.signals.read()
    else:
        records_df = read_landed(spark, data_dir, "kline_records")
        as_of = scope.as_of or get_max_timestamp(records_df, "published_at")
        signals_df = detect_signals(
            drop_late_and_duplicate_candles(
                materialize(closed_minute_candles(valid_updates(records_df)))
            )
        )
    active_df = _filter_to_scope(signals_df, "detected_at", scope).where(
        is_unexpired(as_of)
    )
    latest_df = top_rows(
        active_df,
        [F.desc("detected_at"), *MARKET_KEY, "open_time", "signal_type"],
        SIGNAL_FEED_ROWS,
    )
    return latest_df.select(
        *MARKET_KEY,
        "open_time",
        "signal_type",
        "place",
        "detected_at",
        "signal_value",
        "description"
    )


def _filter_to_scope(df: DataFrame, timestamp_col: str, scope: Scope) -> DataFrame:
    df = df.where(scope.covers())
    return (
        df.where(F.col(timestamp_col) <= timestamp_literal(scope.as_of))
        if scope.as_of
        else df
    )
