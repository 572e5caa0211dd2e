"""Incrementally update an existing lake with newly landed or streamed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.plans.gold import build_gold
from chandlery.plans.silver import upsert_new_bronze_files
from chandlery.session import materialize, new_scratch_path
from chandlery.sources.lake import Lake
from chandlery.sources.landing import has_landed
from chandlery.steps import run_concurrently
from chandlery.streaming.consumer import consume_landed

_MARKET_DAY_KEY = [*MARKET_KEY, "trade_date"]


def catch_up(spark: SparkSession, data_dir: str, lake_dir: str) -> dict[str, str]:
    """Ingest new bronze files and records, and rebuild the gold partitions affected by them or by streaming writes.

    Streamed candles are compacted along with the landed ones, so models and tests don't have to deduplicate on read.
    """
    lake = Lake(spark, lake_dir)
    if has_landed(spark, data_dir, "kline_records"):
        consume_landed(lake, data_dir)
    upsert_new_bronze_files(lake, data_dir, compact=True)
    return build_gold(lake)


def audited_catch_up(spark: SparkSession, data_dir: str, lake_dir: str) -> DataFrame:
    """Run `catch_up` and report, per market and day, the candles added and replaced and volatility before and after.

    The audit first snapshots the timestamps of all minute candles, a scan that `catch_up` alone doesn't need. Only
    changed date partitions are then compared row by row.
    """
    lake = Lake(spark, lake_dir)
    silver = lake.silver_klines
    is_minute = F.col("timeframe") == "1m"
    trade_date = F.col("partition_date").alias("trade_date")

    def read_volatility() -> DataFrame:
        return lake.mart_volatility.read().withColumn(
            "trade_date", F.col("window_start").cast("date")
        )

    previous_revisions = silver.revisions()
    snapshot_path = new_scratch_path(spark, "times")
    times = silver.read(is_minute).select(
        *MARKET_KEY, "open_ms", "partition_date", F.col("ingested_at").alias("before")
    )
    previous_vol = read_volatility().select(
        *_MARKET_DAY_KEY, F.col("realized_vol_30d").alias("earlier_vol_30d")
    )
    _, previous_vol = run_concurrently(
        spark,
        lambda: times.write.parquet(snapshot_path),
        lambda: materialize(previous_vol),
    )
    catch_up(spark, data_dir, lake_dir)

    revisions = silver.revisions()
    changed_partitions = [
        name
        for name, revision in revisions.items()
        if previous_revisions.get(name) != revision
    ]
    dates = [F.lit(name.partition("=")[2]).cast("date") for name in changed_partitions]
    previous_times = (
        spark.read.schema(times.schema)
        .parquet(snapshot_path)
        .where(F.col("partition_date").isin(dates))
    )
    unchanged = silver.read(
        is_minute, revisions.keys() - changed_partitions
    ).withColumn("before", F.col("ingested_at"))
    change_counts = (
        silver.read(is_minute, changed_partitions)
        .join(previous_times.drop("partition_date"), ["open_ms", *MARKET_KEY], "left")
        .unionByName(unchanged)
        .groupBy(*MARKET_KEY, trade_date)
        .agg(
            F.count("*").alias("candle_count"),
            F.count_if(F.isnull("before")).alias("added_count"),
            F.count_if(F.col("ingested_at") > F.col("before")).alias("replaced_count"),
        )
    )
    bars = (
        lake.fact_candles.read(is_minute)
        .groupBy(*MARKET_KEY, trade_date)
        .agg(
            F.max_by("close_price", "open_time").alias("day_close"),
            F.sum("volume").alias("day_volume"),
        )
    )
    current_vol = read_volatility().select(
        *_MARKET_DAY_KEY, "realized_vol_7d", "realized_vol_30d", "avg_true_range"
    )
    return (
        change_counts.join(bars, _MARKET_DAY_KEY)
        .join(current_vol, _MARKET_DAY_KEY)
        .join(previous_vol, _MARKET_DAY_KEY, "left")
    )
