"""Load coin listings from the metadata providers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.session import materialize
from chandlery.sources.coins import decode_listings
from chandlery.sources.intake import IncrementalFiles
from chandlery.sources.lake import Lake
from chandlery.steps import run_concurrently

log = logging.getLogger(__name__)


def load_coins(lake: Lake, data_dir: str) -> int:
    """Upsert new listings into bronze (full payload) and silver; quarantine invalid ones and return their count."""
    if not (new_files := IncrementalFiles(lake, data_dir, "coin_snapshots")):
        return 0
    listings = materialize(decode_listings(new_files.read()))
    valid = listings.where(F.isnull("problem"))
    invalid = listings.where(F.isnotnull("problem"))
    *_, invalid_count = run_concurrently(
        lake.spark,
        lambda: lake.bronze_coins.upsert(valid),
        lambda: lake.silver_coins.upsert(valid),
        lambda: lake.invalid_snapshots.upsert(invalid),
        invalid.count,
    )
    new_files.record()
    if invalid_count:
        log.warning(
            "%d coin payloads are invalid; they are kept in %s",
            invalid_count,
            lake.invalid_snapshots.path,
        )
    return invalid_count


def coin_metadata_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the landed coin listings and return the silver table, with one row per provider, coin and day."""
    lake = Lake(spark, lake_dir)
    load_coins(lake, data_dir)
    return lake.silver_coins.read().select(
        "provider",
        "coin_id",
        "snapshot_date",
        "symbol",
        "coin_name",
        "market_cap_rank",
        "category",
        "ingested_at",
    )
