"""Decoding of exchange WebSocket messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.symbols import from_socket_symbol
from chandlery.operators.decoding import JsonField, decode_json
from chandlery.sources.letters import JSON_DECODE_ERROR, SCHEMA_VALIDATION_ERROR

# JSON paths of the candle update fields. Some keys differ only by case, and most numbers are encoded as strings.
MESSAGE_FIELDS = (
    JsonField("event", "data.e", "string"),
    JsonField("ts", "data.E", "bigint"),
    JsonField("symbol", "data.k.s", "string"),
    JsonField("timeframe", "data.k.i", "string"),
    JsonField("open_time", "data.k.t", "bigint"),
    JsonField("close_time", "data.k.T", "bigint"),
    JsonField("open_price", "data.k.o", "double"),
    JsonField("high_price", "data.k.h", "double"),
    JsonField("low_price", "data.k.l", "double"),
    JsonField("close_price", "data.k.c", "double"),
    JsonField("volume", "data.k.v", "double"),
    JsonField("quote_volume", "data.k.q", "double"),
    JsonField("trade_count", "data.k.n", "int"),
    JsonField("is_closed", "data.k.x", "boolean"),
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Flatten candle updates. Malformed messages get a `reason` and a `problem`; other event types are dropped."""
    reason = F.when(~F.col("is_json"), JSON_DECODE_ERROR).when(
        F.isnotnull("problem"), SCHEMA_VALIDATION_ERROR
    )
    return (
        decode_json(messages, "body", MESSAGE_FIELDS, quoted_numbers=True)
        .where(~F.col("is_json") | (F.col("event") == "kline"))
        .withColumns({"reason": reason, "symbol": from_socket_symbol("symbol")})
    )
