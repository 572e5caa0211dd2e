"""Replay dead letters to recover candles that the consumer failed to write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MEASURE_COLUMNS, SERIES_KEY
from chandlery.functions.encodings import text_from_base64
from chandlery.functions.times import DAY, floor_to_period, parse_iso, timestamp_of
from chandlery.models.candles import to_silver
from chandlery.session import materialize
from chandlery.sources.history import read_bronze
from chandlery.sources.lake import Lake
from chandlery.sources.landing import has_landed, read_landed
from chandlery.sources.letters import FLUSH_FAILED
from chandlery.sources.records import decode_records, updates_to_bronze
from chandlery.steps import run_concurrently
from chandlery.streaming.consumer import recover_flushes

_CANDLE_KEY = ["open_time", *SERIES_KEY]


def replay_dead_letters(
    lake: Lake, dead_letters: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Restore closed candles from failed flushes if missing from `bronze`, and quarantine unrecoverable dead letters.

    Returns one row per recoverable candle, from its latest dead letter, with `outcome` 'restored' or 'already_stored'.
    """
    payload = F.when(F.col("reason") == FLUSH_FAILED, text_from_base64("raw_b64"))
    decoded = materialize(
        decode_records(dead_letters.withColumn("payload", payload)).drop("payload")
    )
    is_recoverable = F.isnull("problem") & F.col("is_closed")
    candles = materialize(
        _with_outcome(_latest_dead_letters(decoded.where(is_recoverable)), bronze)
    )
    restored = updates_to_bronze(
        candles.where(F.col("outcome") == "restored")
    ).withColumn("record_id", F.lit(None))

    def restore() -> None:
        # Write bronze last: it determines what counts as stored, so an interrupted replay is completed by the next run.
        lake.silver_klines.upsert(to_silver(restored, "replay"))
        lake.bronze_klines.upsert(restored)

    run_concurrently(
        lake.spark,
        restore,
        lambda: lake.unrecovered_letters.upsert(decoded.where(~is_recoverable)),
    )
    return candles


def dead_letter_replay(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recover failed flushes, then replay the dead letters from both the lake and the landing zone.

    A dead letter never overwrites an existing candle.
    """
    lake = Lake(spark, lake_dir)
    recover_flushes(lake)
    dead_letters = lake.dead_letters.read().drop("month_key")
    if has_landed(spark, data_dir, "dead_letters"):
        dead_letters = dead_letters.unionByName(
            read_landed(spark, data_dir, "dead_letters")
        )
    return replay_dead_letters(
        lake, dead_letters, read_bronze(spark, data_dir, lake.root)
    ).select(
        *SERIES_KEY,
        timestamp_of("open_time").alias("open_time"),
        *MEASURE_COLUMNS,
        "letter_id",
        "letter_count",
        "outcome"
    )


def _latest_dead_letters(recoverable: DataFrame) -> DataFrame:
    written_at = F.coalesce(parse_iso("ts_utc"), timestamp_of("close_time"))
    record = F.struct(
        "letter_id", "close_time", *MEASURE_COLUMNS, written_at.alias("published_at")
    )
    candles = recoverable.groupBy(*_CANDLE_KEY).agg(
        F.max(record).alias("letter"), F.count("*").alias("letter_count")
    )
    return candles.select(*_CANDLE_KEY, "letter.*", "letter_count")


def _with_outcome(candles: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add `outcome` by looking up each candle in bronze. Dead letters are bursty, so only their days are compared."""
    days = sorted(
        day
        for (day,) in candles.select(floor_to_period("open_time", DAY))
        .distinct()
        .collect()
    ) or [0]
    in_range = F.col("open_time").between(days[0], days[-1] + DAY)
    existing = (
        bronze.where(in_range & floor_to_period("open_time", DAY).isin(days))
        .select(*_CANDLE_KEY)
        .distinct()
    )
    joined = candles.join(
        existing.withColumn("outcome", F.lit("already_stored")), _CANDLE_KEY, "left"
    )
    return joined.fillna({"outcome": "restored"})
