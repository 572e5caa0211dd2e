"""Trade stream: deduplicate trades, build one-minute candles, and detect large trades and activity bursts."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.times import (
    HOUR,
    MINUTE,
    epoch_ms_ceiling,
    floor_to_period,
    timestamp_of,
)
from chandlery.models.signals import HISTORY_LENGTH
from chandlery.models.trades import (
    ARRIVAL_ORDER,
    BURST_MIN_TRADES,
    TRADE_KEY,
    to_partial_candles,
    finalize_candles,
    is_valid_trade,
    flag_trade_bursts,
    large_trades,
    merge_partial_candles,
)
from chandlery.operators.joins import join_salted
from chandlery.operators.picking import top_per_key
from chandlery.sources.lake import Lake
from chandlery.sources.landing import stream_landed
from chandlery.sources.letters import (
    SCHEMA_VALIDATION_ERROR,
    TRADE_TOPIC,
    to_dead_letters,
)
from chandlery.steps import run_concurrently
from chandlery.streaming.runtime import ROCKSDB_STATE_SETTINGS, Batch, start_stream

# Lateness is measured per trade, from event time to ingestion time. Unlike a watermark, it is independent of batching.
ALLOWED_LATENESS = 10 * MINUTE


def with_unseen_keys(feed: DataFrame) -> DataFrame:
    """Union the feed with one key-only row, flagged `is_unseen`, for each trade not seen in an earlier batch.

    State holds only each trade's key and first batch timestamp, so duplicates are detected however late they arrive.
    Duplicates are partially aggregated before the shuffle, and a high-volume market is distributed across all tasks.
    """
    # In a stream, current_timestamp() is constant within a batch, even when the batch is replayed.
    keys = feed.select(*TRADE_KEY, F.current_timestamp().alias("batch_time"))
    unseen_keys = (
        keys.groupBy(*TRADE_KEY)
        .agg(F.min("batch_time").alias("first_seen"))
        .where(F.col("first_seen") == F.current_timestamp())
        .select(*TRADE_KEY, F.lit(True).alias("is_unseen"))
    )
    return feed.unionByName(unseen_keys, allowMissingColumns=True)


def deduplicate_trades(batch_df: DataFrame) -> DataFrame:
    """Return the earliest ingested record of each unseen trade in a batch of `with_unseen_keys` output."""
    columns = batch_df.drop("is_unseen").columns
    earliest_values = [
        F.min_by(name, "ingested_at").alias(name)
        for name in columns
        if name not in TRADE_KEY
    ]
    trades = batch_df.groupBy(*TRADE_KEY).agg(
        *earliest_values, F.max("is_unseen").alias("is_unseen")
    )
    return trades.where("is_unseen").select(*columns)


def _store_trades(batch: Batch, lake: Lake, deliveries: DataFrame) -> None:
    """Write valid trades to the silver table and invalid trades to the dead-letter table."""
    batch.store(
        lake.silver_trades,
        deliveries.where(is_valid_trade()).withColumn(
            "trade_time", timestamp_of("trade_time")
        ),
    )
    dead_letters = to_dead_letters(
        deliveries.where(~is_valid_trade()),
        letter_id=F.xxhash64(*TRADE_KEY),
        reason=F.lit(SCHEMA_VALIDATION_ERROR),
        error=F.lit("price and quantity must be positive"),
        raw=F.to_json(F.struct(*deliveries.drop("ingested_ms").columns)),
        time="ingested_at",
        topic=TRADE_TOPIC,
    )
    batch.store(lake.dead_letters, dead_letters)


def _store_candles(batch: Batch, lake: Lake, deliveries: DataFrame) -> None:
    """Merge the batch into the minute candles that still accept trades, and write a new version of each updated one."""
    trades = deliveries.where(is_valid_trade())
    partial_candles = to_partial_candles(
        trades.where(_is_within_allowed_lateness()), "ingested_ms"
    )
    candles = batch.cached(
        merge_partial_candles(
            batch.after_carried("open_minutes", partial_candles), *_latest_arrival()
        )
    )
    latest_ingestion = candles.groupBy(*MARKET_KEY).agg(
        F.max("ingested_ms").alias("clock_ms")
    )
    open_candles = join_salted(candles, latest_ingestion, MARKET_KEY, "open_ms").where(
        F.col("open_ms") >= _oldest_open_minute()
    )
    batch.store(lake.trade_candles, finalize_candles(candles.where("is_new")))
    batch.store(lake.late_trades, trades.where(~_is_within_allowed_lateness()))
    batch.carry("open_minutes", open_candles.select(*partial_candles.columns))


def _store_large_trades(batch: Batch, lake: Lake, deliveries: DataFrame) -> None:
    """Write the batch's large trades and save each market's most recent trades as history for the next batch."""
    trades = batch.after_carried("last_trades", deliveries.where(is_valid_trade()))
    new_large_trades = large_trades(trades).where("is_new")
    history = top_per_key(
        trades, MARKET_KEY, [F.desc(name) for name in ARRIVAL_ORDER], HISTORY_LENGTH
    )
    batch.store(
        lake.large_trades,
        new_large_trades.withColumn("trade_time", timestamp_of("trade_time")),
    )
    batch.carry("last_trades", history.select(*deliveries.columns))


def _store_bursts(batch: Batch, lake: Lake, deliveries: DataFrame) -> None:
    """Recompute bursts from each market's earliest updated minute onward, since a late trade affects later minutes.

    State holds the trade counts for the open minutes, the hour before them, and each market's first minute.
    """
    new_counts = deliveries.where(
        is_valid_trade() & _is_within_allowed_lateness()
    ).select(
        *MARKET_KEY,
        floor_to_period("trade_time", MINUTE).alias("open_ms"),
        F.lit(1).cast("bigint").alias("trade_count"),
        "ingested_ms",
    )
    minute_counts = batch.cached(
        batch.after_carried("minute_counts", new_counts)
        .groupBy(*MARKET_KEY, "open_ms")
        .agg(F.sum("trade_count").alias("trade_count"), *_latest_arrival())
    )
    market_bounds = minute_counts.groupBy(*MARKET_KEY).agg(
        F.min("open_ms").alias("first_ms"),
        F.min(F.when(F.col("is_new"), F.col("open_ms"))).alias("touched_ms"),
        F.max("ingested_ms").alias("clock_ms"),
    )
    minute_counts = join_salted(minute_counts, market_bounds, MARKET_KEY, "open_ms")
    may_have_changed = (F.col("open_ms") >= F.col("touched_ms")) & (
        F.col("trade_count") >= BURST_MIN_TRADES
    )
    signals = (
        flag_trade_bursts(minute_counts)
        .where(may_have_changed)
        .withColumnRenamed("is_burst", "is_active")
    )
    should_retain = (F.col("open_ms") >= _oldest_open_minute() - HOUR) | (
        F.col("open_ms") == F.col("first_ms")
    )
    batch.store(
        lake.activity_bursts,
        signals.withColumn("minute_start", timestamp_of("open_ms")),
    )
    batch.carry(
        "minute_counts", minute_counts.where(should_retain).select(*new_counts.columns)
    )


OUTPUTS = {
    "trades": _store_trades,
    "candles": _store_candles,
    "large": _store_large_trades,
    "bursts": _store_bursts,
}


def start_trade_stream(
    feed: DataFrame,
    lake: Lake,
    outputs: Collection[str] = tuple(OUTPUTS),
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes the selected `outputs`. Each market's trades must arrive in ingestion order.

    Each combination of outputs has its own checkpoint and state. An output must be written by only one stream.
    """
    writers = [OUTPUTS[output] for output in outputs]

    def write_batch(batch: Batch) -> None:
        deduplicated = deduplicate_trades(batch.rows)
        deliveries = batch.cached(
            deduplicated.withColumn("ingested_ms", epoch_ms_ceiling("ingested_at"))
        )
        # Update the state and materialize the cache in a single job before the writers read it.
        deliveries.count()
        run_concurrently(
            lake.spark,
            *[partial(writer, batch, lake, deliveries) for writer in writers],
        )

    stream_name = "-".join(["trades", *sorted(outputs)])
    return start_stream(
        with_unseen_keys(feed),
        lake,
        stream_name,
        write_batch,
        every,
        ROCKSDB_STATE_SETTINGS,
    )


def stream_trade_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store the landed trades, dead-letter the invalid ones, and return the stored trades."""
    trades = _stream_landed(spark, data_dir, lake_dir, "trades").silver_trades.read()
    return trades.select(
        *MARKET_KEY,
        "trade_id",
        "trade_time",
        "trade_date",
        "price",
        "quantity",
        "is_buyer_maker",
        "ingested_at",
    )


def stream_trade_candles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build and return minute candles from the landed trades. Trades over ten minutes late go to `late_trades`."""
    return (
        _stream_landed(spark, data_dir, lake_dir, "candles")
        .trade_candles.read()
        .drop("partition_date")
    )


def stream_large_trades(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flag and return the landed trades that are unusually large relative to their market's previous 60 trades."""
    return (
        _stream_landed(spark, data_dir, lake_dir, "large")
        .large_trades.read()
        .drop("month_key")
    )


def stream_activity_bursts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flag and return the minutes in which a market's trade rate exceeded three times that of the preceding hour."""
    bursts = _stream_landed(spark, data_dir, lake_dir, "bursts").activity_bursts.read()
    return bursts.where("is_active").drop("is_active", "batch_no", "month_key")


def _stream_landed(
    spark: SparkSession, data_dir: str, lake_dir: str | None, output: str
) -> Lake:
    lake = Lake(spark, lake_dir)
    start_trade_stream(
        stream_landed(spark, data_dir, "bronze_trades"), lake, [output]
    ).awaitTermination()
    return lake


def _latest_arrival() -> list[Column]:
    """Return aggregates for a minute's latest ingestion time and whether the current batch updated it."""
    return [F.max("ingested_ms").alias("ingested_ms"), F.max("is_new").alias("is_new")]


def _is_within_allowed_lateness() -> Column:
    return F.col("trade_time") >= F.col("ingested_ms") - ALLOWED_LATENESS


def _oldest_open_minute() -> Column:
    """Return the earliest minute that can still receive on-time trades ingested at or after the market's `clock_ms`."""
    return floor_to_period(F.col("clock_ms") - ALLOWED_LATENESS, MINUTE)
