"""The coin and exchange dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.operators.picking import first_per_key, latest_per_key


def coin_dimension(listings: DataFrame) -> DataFrame:
    """Return each coin's latest listing. Snapshot date takes precedence, so reloading an older day has no effect."""
    latest = latest_per_key(
        listings,
        ["coin_id"],
        ("snapshot_date", "ingested_at", "provider", "snapshot_id"),
    )
    return latest.select(
        "coin_id",
        "symbol",
        "coin_name",
        "market_cap_rank",
        "category",
        F.col("snapshot_date").alias("updated_at"),
    )


def top_coin_per_ticker(coins: DataFrame) -> DataFrame:
    """Return the top-ranked coin per `ticker`. Tickers aren't unique, but markets identify coins only by ticker."""
    top_ranked = first_per_key(
        coins, ["symbol"], [F.asc_nulls_last("market_cap_rank"), "coin_id"]
    )
    return top_ranked.select(
        F.col("symbol").alias("ticker"), "coin_id", "coin_name", "market_cap_rank"
    )


def exchange_dimension(exchanges: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each exchange's latest record with its counts of listed and active markets."""
    latest = latest_per_key(
        exchanges, ["exchange_id"], ("updated_at", "exchange_name", "country")
    )
    counts = markets.groupBy(F.col("exchange").alias("exchange_id")).agg(
        F.count("*").alias("market_count"),
        F.count_if("is_active").alias("active_count"),
    )
    return latest.join(counts, "exchange_id", "left").fillna(
        {"market_count": 0, "active_count": 0}
    )
