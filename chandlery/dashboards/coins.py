"""Dashboard dataset of coins ranked by market cap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.times import to_naive_utc
from chandlery.operators.picking import latest_per_key, top_per_key
from chandlery.sources.coins import read_listings
from chandlery.sources.history import FULL_SCOPE, Scope


def top_coins(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE, top: int = 100
) -> DataFrame:
    """Return the top coins by market-cap rank per provider and day, with unranked coins last.

    Coins are not tied to a market, so `as_of` is the only scope field that applies.
    """
    listings_df = read_listings(spark, data_dir)
    if scope.as_of:
        listings_df = listings_df.where(
            F.col("snapshot_date") <= to_naive_utc(scope.as_of).date()
        )
    group_keys = ("provider", "snapshot_date")
    latest_df = latest_per_key(
        listings_df, ("coin_id", *group_keys), ("ingested_at", "snapshot_id")
    )
    ranked_df = top_per_key(
        latest_df, group_keys, [F.asc_nulls_last("market_cap_rank"), "coin_id"], top
    )
    return ranked_df.select(
        *group_keys, "place", "coin_id", "symbol", "coin_name", "market_cap_rank"
    )
