"""Streaming monitors for cross-exchange price divergence, market data freshness and dead-letter rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.times import (
    epoch_micros,
    parse_iso,
    timestamp_literal,
    timestamp_of,
)
from chandlery.models.spreads import minute_spreads
from chandlery.operators.picking import latest_per_key, get_max_timestamp
from chandlery.sources.lake import Lake
from chandlery.sources.landing import stream_landed
from chandlery.sources.records import valid_updates
from chandlery.streaming.runtime import Batch, start_stream

DIVERGENCE_PCT = 0.5
SILENCE_SECONDS = 300

_INTERNAL_COLUMNS = ("is_active", "batch_no", "month_key")


def start_divergence_monitor(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Flag minutes in which a symbol's close price differs by more than 0.5% across exchanges.

    Corrections can arrive at any time, so close prices are stored in a table by hour. Each batch reads back the
    affected hours and re-evaluates its minutes, which may update or retract an earlier signal.
    """

    def detect_divergences(batch: Batch) -> None:
        closed_candles = valid_updates(batch.rows).where(
            F.col("is_closed") & (F.col("timeframe") == "1m")
        )
        closes = closed_candles.select(
            *MARKET_KEY, F.col("open_time").alias("open_ms"), "close_price", "record_id"
        )
        closes = batch.cached(
            latest_per_key(closes, ("open_ms", *MARKET_KEY), ["record_id"])
        )
        batch.store(lake.exchange_closes, closes)
        spreads = minute_spreads(
            lake.exchange_closes.read_matching(closes.select("symbol", "open_ms"))
        )
        is_wide = F.coalesce(F.col("spread_pct") > DIVERGENCE_PCT, F.lit(False))
        # A minute reported by only one exchange cannot have an earlier signal to retract.
        signals = spreads.where(F.col("reporting_count") > 1)
        batch.store(
            lake.divergences,
            signals.withColumns(
                {"open_time": timestamp_of("open_ms"), "is_active": is_wide}
            ),
        )

    return start_stream(records, lake, "divergence-monitor", detect_divergences, every)


def start_silence_monitor(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Alert when a market has had no updates for more than five minutes, and close the alert when they resume.

    Lag is measured in event time, against the latest valid record of any market. Each market's last-seen timestamp
    is kept as state across batches, so a market is checked even when a batch has no records for it.
    """

    def check_freshness(batch: Batch) -> None:
        heartbeats = valid_updates(batch.rows).select(
            *MARKET_KEY, "published_at", F.lit(False).alias("was_alerted")
        )
        gaps = batch.cached(
            _find_activity_gaps(batch.after_carried("last_signs", heartbeats))
        )
        max_event_time = timestamp_literal(get_max_timestamp(gaps, "silent_from"))
        lag = (
            epoch_micros(F.coalesce("resumed_at", max_event_time))
            - epoch_micros("silent_from")
        ) / 1e6
        flagged_gaps = gaps.withColumns(
            {"lag_seconds": lag, "is_active": lag > SILENCE_SECONDS}
        )
        open_gaps = flagged_gaps.where(F.isnull("resumed_at")).select(
            *MARKET_KEY, "silent_from", "is_active"
        )
        batch.carry("last_signs", open_gaps.toDF(*heartbeats.columns))
        batch.store(
            lake.silences, flagged_gaps.where(F.col("is_active") | F.col("was_alerted"))
        )

    return start_stream(records, lake, "silence-monitor", check_freshness, every)


def start_dead_letter_monitor(
    dead_letters: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Count dead letters per topic, reason and hour. No watermark is needed: state is only a few rows per hour."""
    rates = (
        dead_letters.withColumn("time", parse_iso("ts_utc"))
        .groupBy("topic", "reason", F.window("time", "1 hour"))
        .agg(
            F.count("*").alias("letter_count"),
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    return start_stream(
        rates,
        lake,
        "letter-monitor",
        lambda batch: batch.store(lake.letter_rates, batch.rows),
        every,
    )


def stream_exchange_divergence(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the divergence monitor on the landed records and return the active signals."""
    lake = Lake(spark, lake_dir)
    start_divergence_monitor(
        stream_landed(spark, data_dir, "kline_records"), lake
    ).awaitTermination()
    return lake.divergences.read().where("is_active").drop(*_INTERNAL_COLUMNS)


def stream_freshness_lag(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the silence monitor on the landed records and return all alerts. Open alerts have a null `resumed_at`."""
    lake = Lake(spark, lake_dir)
    start_silence_monitor(
        stream_landed(spark, data_dir, "kline_records"), lake
    ).awaitTermination()
    return lake.silences.read().where("is_active").drop(*_INTERNAL_COLUMNS)


def dead_letter_rates(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return counts of the landed dead letters per topic, reason and hour."""
    lake = Lake(spark, lake_dir)
    start_dead_letter_monitor(
        stream_landed(spark, data_dir, "dead_letters"), lake
    ).awaitTermination()
    return lake.letter_rates.read().drop("month_key")


def _find_activity_gaps(heartbeats: DataFrame) -> DataFrame:
    """Return each market's gaps that could exceed the silence threshold, plus the open gap after its last heartbeat.

    Such a gap cannot fit in a five-minute bucket, so the window only needs each bucket's first and last heartbeat.
    """
    buckets = heartbeats.groupBy(
        *MARKET_KEY,
        F.window("published_at", f"{SILENCE_SECONDS} seconds"),
        "was_alerted",
    ).agg(
        F.min("published_at").alias("first_sign"),
        F.max("published_at").alias("silent_from"),
    )
    resumed_at = F.lead("first_sign").over(
        Window.partitionBy(*MARKET_KEY).orderBy("first_sign", "silent_from")
    )
    return buckets.select(
        *MARKET_KEY, "silent_from", resumed_at.alias("resumed_at"), "was_alerted"
    )
