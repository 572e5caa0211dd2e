"""Load the bronze log into the silver table and the archive."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import CANDLE_COLUMNS, SERIES_KEY
from chandlery.functions.symbols import path_safe
from chandlery.models.candles import to_silver
from chandlery.sources.history import CandleHistory, LandedHistory, Scope, SilverHistory
from chandlery.sources.intake import IncrementalFiles
from chandlery.sources.lake import Lake
from chandlery.sources.landing import has_landed, read_landed

log = logging.getLogger(__name__)

STAGING_VIEW = "stg_klines"


def rebuild_silver(lake: Lake, data_dir: str) -> int:
    """Overwrite silver with the deduplicated candles from the landed log and the lake's bronze table.

    Each row keeps its origin, so version precedence matches the original load. Returns the number of rows written.
    """
    silver = lake.silver_klines
    origin = (
        F.when(F.isnotnull("record_id"), "stream")
        .when(F.isnotnull("source_file"), "backfill")
        .otherwise("replay")
    )
    lake_candles = to_silver(lake.bronze_klines.read().drop("partition_date"), origin)
    if (
        not has_landed(lake.spark, data_dir, "bronze_klines")
        and not lake.bronze_klines.is_empty()
    ):
        return silver.replace(lake_candles)
    landed_files = IncrementalFiles(lake, data_dir, "bronze_klines", all_files=True)
    row_count = silver.replace(lake_candles.unionByName(_as_silver(landed_files)))
    landed_files.record(silver.head().rebuilds)
    return row_count


def upsert_new_bronze_files(lake: Lake, data_dir: str, compact: bool = False) -> None:
    """Upsert unprocessed files from the landed bronze log, if it exists, into silver.

    With `compact`, the same write also compacts silver's streaming micro-batches.
    """
    silver = lake.silver_klines
    upsert = silver.upsert_and_compact if compact else silver.upsert
    if not has_landed(lake.spark, data_dir, "bronze_klines"):
        log.info(
            "%s has no bronze log; the lake's own candles are all there is", data_dir
        )
    elif new_files := IncrementalFiles(
        lake, data_dir, "bronze_klines", silver.head().rebuilds
    ):
        upsert(_as_silver(new_files))
        new_files.record(silver.head().rebuilds)


def load_candle_history(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    as_of: datetime | None = None,
) -> CandleHistory:
    """Return the candle history from the landed log or, given `lake_dir`, from silver after upserting new files."""
    if lake_dir is None:
        return LandedHistory(spark, data_dir, Scope(as_of))
    lake = Lake(spark, lake_dir)
    upsert_new_bronze_files(lake, data_dir)
    return SilverHistory(lake, Scope(as_of))


def create_staging_view(lake: Lake) -> DataFrame:
    """Register the deduplicated silver candles as the `stg_klines` temp view and return its DataFrame."""
    staged = lake.silver_klines.read().drop("origin", "record_id")
    staged.createOrReplaceTempView(STAGING_VIEW)
    return staged


def silver_rebuild(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver from bronze and return its staging view."""
    lake = Lake(spark, lake_dir)
    rebuild_silver(lake, data_dir)
    return create_staging_view(lake).select(
        *CANDLE_COLUMNS, "ingested_at", "partition_date"
    )


def read_archive(
    lake: Lake, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Read archived rows dated `first` through `last`, inclusive. Other date partitions are pruned."""
    return lake.kline_archive.read(
        F.col("partition_date").between(first.isoformat(), last.isoformat())
    )


def bronze_archive(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Archive the landed bronze rows unchanged, overwriting their date partitions, and summarize the archive.

    The archive is partitioned by date only: a partition per series and date would hold 1440 rows, far too few for a
    Parquet file. Instead, files are sorted by series, and `archive_key` identifies each series and date.
    """
    lake = Lake(spark, lake_dir)
    lake.kline_archive.replace_partitions(read_landed(spark, data_dir, "bronze_klines"))
    archive_key = F.format_string(
        "klines/%s/%s/%s/date=%s",
        "exchange",
        path_safe("symbol"),
        "timeframe",
        F.col("partition_date").cast("string"),
    )
    return (
        read_archive(lake)
        .groupBy(*SERIES_KEY, "partition_date")
        .agg(
            archive_key.alias("archive_key"),
            F.count("*").alias("row_count"),
            F.count_distinct("open_time").alias("candle_count"),
            F.count("source_file").alias("backfilled_rows"),
            F.min("open_time").alias("first_open_time"),
            F.max("open_time").alias("last_open_time"),
        )
    )


def _as_silver(landed_files: IncrementalFiles) -> DataFrame:
    return to_silver(landed_files.read(), "archive").withColumn(
        "record_id", F.lit(None)
    )
