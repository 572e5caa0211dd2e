"""Coin listings from the metadata providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.operators.decoding import JsonField, decode_json
from chandlery.sources.landing import read_landed

LISTING_FIELDS = (
    JsonField("coin_id", "id", "string"),
    JsonField("symbol", "symbol", "string"),
    JsonField("coin_name", "name", "string"),
    JsonField("market_cap_rank", "market_cap_rank", "int", required=False),
)


def decode_listings(snapshots: DataFrame) -> DataFrame:
    """Parse each JSON payload into columns, uppercase the ticker and add `problem`, which is null for valid payloads.

    Provider listings don't include a category, so `category` is always null.
    """
    return decode_json(snapshots, "payload", LISTING_FIELDS).withColumns(
        {"symbol": F.upper("symbol"), "category": F.lit(None).cast("string")}
    )


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid listings from the landing zone."""
    return decode_listings(read_landed(spark, data_dir, "coin_snapshots")).where(
        F.isnull("problem")
    )
