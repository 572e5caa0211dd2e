"""Records of the candle topic: one flat JSON object per candle update, keyed by its series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.candles import SERIES_KEY
from chandlery.operators.decoding import JsonField, decode_json

RECORD_FIELDS = (
    JsonField("exchange", "exchange", "string"),
    JsonField("symbol", "symbol", "string"),
    JsonField("timeframe", "interval", "string"),
    JsonField("open_time", "open_time", "bigint"),
    JsonField("close_time", "close_time", "bigint"),
    JsonField("open_price", "open", "double"),
    JsonField("high_price", "high", "double"),
    JsonField("low_price", "low", "double"),
    JsonField("close_price", "close", "double"),
    JsonField("volume", "volume", "double"),
    JsonField("quote_volume", "quote_volume", "double"),
    JsonField("trade_count", "trade_count", "int"),
    JsonField("is_closed", "is_closed", "boolean"),
    JsonField("ts", "ts", "bigint"),
)


def record_key() -> Column:
    """Build the record key, which keeps the updates of a series in the same partition and in order."""
    return F.concat_ws(":", *SERIES_KEY)


def record_payload() -> Column:
    """Serialize a candle update's columns to a JSON payload."""
    return F.to_json(
        F.struct(*[F.col(field.column).alias(field.path) for field in RECORD_FIELDS])
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Parse each `payload` into columns and add `problem`, which is null for valid records."""
    return decode_json(records, "payload", RECORD_FIELDS)


def valid_updates(records: DataFrame) -> DataFrame:
    """Decode the records and keep only the valid ones."""
    return decode_records(records).where(F.isnull("problem"))


def updates_to_bronze(updates: DataFrame) -> DataFrame:
    """Map decoded records to the bronze columns. `source_file` is null for streamed rows."""
    return updates.withColumnsRenamed(
        {"published_at": "ingested_at", "quote_volume": "quote_asset_volume"}
    ).withColumn("source_file", F.lit(None).cast("string"))
