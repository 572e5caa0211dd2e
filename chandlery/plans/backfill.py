"""Backfill and incremental loads of fetched candle history into bronze and silver."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import CANDLE_COLUMNS, OHLCV, SERIES_KEY
from chandlery.models.candles import to_silver
from chandlery.plans.silver import upsert_new_bronze_files
from chandlery.session import materialize
from chandlery.sources.intake import IncrementalFiles
from chandlery.sources.lake import Lake
from chandlery.sources.landing import read_landed
from chandlery.sources.pages import (
    ALL_PAGES,
    PageFilter,
    extract_candles,
    list_fetches,
    read_pages,
    expand_to_full_fetches,
)
from chandlery.steps import run_concurrently

log = logging.getLogger(__name__)

# Runs are scheduled every six hours with a one-day lookback, so a missed run leaves no gap.
LAST_DAY = PageFilter(timeframe="1m", days=1)

_CANDLE_KEY = [*SERIES_KEY, "open_time"]


@dataclass(frozen=True)
class LandedPages:
    """Parsed landed pages: their `fetches`, and the `candles` from complete fetches in the bronze schema."""

    fetches: DataFrame
    candles: DataFrame


def read_landed_pages(
    spark: SparkSession,
    data_dir: str,
    page_filter: PageFilter = ALL_PAGES,
    new_files: IncrementalFiles | None = None,
) -> LandedPages:
    """Parse the pages matching `page_filter` once, for reuse by all target tables.

    If `new_files` is given, only fetches with at least one new page are included.
    """
    pages = read_pages(spark, data_dir)
    if new_files is not None:
        pages = expand_to_full_fetches(pages, new_files.read())
    fetches = materialize(
        list_fetches(pages, read_landed(spark, data_dir, "markets"), page_filter)
    )
    return LandedPages(
        fetches, materialize(extract_candles(pages, fetches, page_filter.days))
    )


def upsert_landed_pages(lake: Lake, landed_pages: LandedPages) -> int:
    """Upsert the candles into bronze and silver, record the failed fetches, and return the failure count."""
    failed_fetches = landed_pages.fetches.where(F.col("failed_pages") > 0)
    *_, failure_count = run_concurrently(
        lake.spark,
        lambda: lake.bronze_klines.upsert(landed_pages.candles),
        lambda: lake.silver_klines.upsert(to_silver(landed_pages.candles, "backfill")),
        lambda: lake.failed_fetches.upsert(failed_fetches),
        failed_fetches.count,
    )
    if failure_count:
        log.warning(
            "%d fetches failed and weren't loaded; they are listed in %s",
            failure_count,
            lake.failed_fetches.path,
        )
    return failure_count


def load_history(lake: Lake, data_dir: str, page_filter: PageFilter = ALL_PAGES) -> int:
    """Load the pages matching `page_filter` into the lake, and return the number of failed fetches."""
    return upsert_landed_pages(
        lake, read_landed_pages(lake.spark, data_dir, page_filter)
    )


def load_new_pages(
    lake: Lake, data_dir: str, page_filter: PageFilter = LAST_DAY
) -> None:
    """Load the fetches that have landed since the previous load. `page_filter` must cover at least `LAST_DAY`."""
    if new_files := IncrementalFiles(lake, data_dir, "ohlcv_pages"):
        upsert_landed_pages(
            lake, read_landed_pages(lake.spark, data_dir, page_filter, new_files)
        )
        new_files.record()


def historical_backfill(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    page_filter: PageFilter = ALL_PAGES,
) -> DataFrame:
    """Load landed history pages and return the silver candles. Where runs overlap, the latest takes precedence."""
    lake = Lake(spark, lake_dir)
    load_history(lake, data_dir, page_filter)
    return lake.silver_klines.read().select(*CANDLE_COLUMNS, "ingested_at")


def incremental_update(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the last day of minute candles from each new run, and return silver with each candle's `outcome`.

    The outcome is 'inserted', 'replaced' or 'kept'. A stored candle is kept if it was ingested after the run began.
    """
    lake = Lake(spark, lake_dir)
    new_files = IncrementalFiles(lake, data_dir, "ohlcv_pages")
    _, landed_pages = run_concurrently(
        spark,
        lambda: upsert_new_bronze_files(lake, data_dir),
        lambda: read_landed_pages(spark, data_dir, LAST_DAY, new_files),
    )
    outcomes = materialize(
        _classify_upserts(lake, to_silver(landed_pages.candles, "backfill"))
    )
    upsert_landed_pages(lake, landed_pages)
    new_files.record()
    return (
        lake.silver_klines.read()
        .join(outcomes, _CANDLE_KEY, "left")
        .fillna({"outcome": "kept"})
        .select(*_CANDLE_KEY, *OHLCV, "quote_volume", "ingested_at", "outcome")
    )


def _classify_upserts(lake: Lake, candles: DataFrame) -> DataFrame:
    incoming = candles.groupBy(*_CANDLE_KEY).agg(F.max("ingested_at").alias("run_at"))
    existing = lake.silver_klines.read(
        partitions=lake.silver_klines.partitions_of(candles)
    )
    outcome = F.when(F.isnull("ingested_at"), "inserted").when(
        F.col("run_at") >= F.col("ingested_at"), "replaced"
    )
    return incoming.join(existing, _CANDLE_KEY, "left").select(
        *_CANDLE_KEY, outcome.alias("outcome")
    )
