"""Landed response pages from the exchanges' historical OHLCV APIs.

A fetch consists of all pages for one exchange, raw symbol, timeframe and run. If any page failed, the fetch has a gap
of unknown size and is skipped entirely.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import OHLCV, SERIES_KEY
from chandlery.functions.times import (
    DAY,
    epoch_ms_ceiling,
    timeframe_length,
    timestamp_literal,
)
from chandlery.operators.joins import join_salted
from chandlery.operators.picking import first_per_key
from chandlery.sources.landing import read_landed
from chandlery.sources.markets import resolve_symbols

FETCH_KEY = ("exchange", "raw_symbol", "timeframe", "run_at")


@dataclass(frozen=True)
class PageFilter:
    """Filters that select which landed candles to load. Unset fields are ignored.

    `symbols` matches either raw or resolved symbols. `days` is the lookback from the start of each run.
    """

    exchange: str | None = None
    symbols: Sequence[str] = ()
    timeframe: str | None = None
    days: int | None = None


ALL_PAGES = PageFilter()


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed pages and add a `source_file` column."""
    return read_landed(spark, data_dir, "ohlcv_pages").withColumn(
        "source_file", F.col("_metadata.file_path")
    )


def expand_to_full_fetches(pages: DataFrame, subset: DataFrame) -> DataFrame:
    """Return all `pages` that share a fetch key with `subset`. File statistics let the scan skip earlier runs."""
    min_run_at = subset.agg(F.min("run_at")).first()[0] or datetime.max
    recent_pages = pages.where(F.col("run_at") >= timestamp_literal(min_run_at))
    return join_salted(
        recent_pages,
        subset.select(*FETCH_KEY).distinct(),
        FETCH_KEY,
        "page_id",
        "left_semi",
    )


def list_fetches(
    pages: DataFrame, markets: DataFrame, filters: PageFilter = ALL_PAGES
) -> DataFrame:
    """List each matching fetch with its resolved `symbol`, `page_count`, `failed_pages` and first `error_text`."""
    for column, value in (
        ("exchange", filters.exchange),
        ("timeframe", filters.timeframe),
    ):
        if value is not None:
            pages = pages.where(F.col(column) == value)
    fetches = pages.groupBy(*FETCH_KEY).agg(
        F.count("*").alias("page_count"),
        F.count("error_text").alias("failed_pages"),
        F.min_by(
            "error_text", F.when(F.isnotnull("error_text"), F.col("page_id"))
        ).alias("error_text"),
    )
    symbols = resolve_symbols(
        pages.select("exchange", "raw_symbol").distinct(), markets
    )
    if filters.symbols:
        symbols = symbols.where(
            F.col("raw_symbol").isin(*filters.symbols)
            | F.col("symbol").isin(*filters.symbols)
        )
    return join_salted(fetches, symbols, ["exchange", "raw_symbol"], "run_at")


def extract_candles(
    pages: DataFrame, fetches: DataFrame, days: int | None = None
) -> DataFrame:
    """Extract the candles of successful `fetches` as bronze rows, one per candle and run.

    Entries that have a missing field or open at or after the start of the run are dropped. Duplicates within a run
    resolve to the first one fetched. The API provides no quote volume or trade count, so both are set to 0.
    """
    successful_fetches = fetches.where(F.col("failed_pages") == 0).select(
        *FETCH_KEY, "symbol"
    )
    entries = (
        join_salted(pages, successful_fetches, FETCH_KEY, "page_id")
        .withColumn("until_ms", epoch_ms_ceiling("run_at"))
        .select("*", F.posexplode("candles").alias("position", "entry"))
        .select(
            *SERIES_KEY,
            "run_at",
            "until_ms",
            "page_id",
            "position",
            "source_file",
            "entry.*",
        )
        .dropna(subset=["open_time", *OHLCV])
        .where(F.col("open_time") < F.col("until_ms"))
    )
    if days is not None:
        entries = entries.where(F.col("open_time") >= F.col("until_ms") - days * DAY)
    return first_per_key(
        entries, ("open_time", *SERIES_KEY, "run_at"), ["page_id", "position"]
    ).select(
        F.col("run_at").alias("ingested_at"),
        *SERIES_KEY,
        "open_time",
        *OHLCV,
        (F.col("open_time") + timeframe_length("timeframe") - 1).alias("close_time"),
        F.lit(0.0).alias("quote_asset_volume"),
        F.lit(0).alias("trade_count"),
        "source_file",
        F.lit(None).cast("bigint").alias("record_id"),
    )
