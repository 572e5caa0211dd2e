"""Dead letters: input that couldn't be processed, stored byte for byte with the failure reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import ColumnOrName, as_column
from chandlery.functions.encodings import to_base64
from chandlery.functions.times import format_iso

# Source topics and failure reasons for dead letters.
KLINE_TOPIC = "klines.raw"
TRADE_TOPIC = "trades.raw"
JSON_DECODE_ERROR = "json_decode_error"
SCHEMA_VALIDATION_ERROR = "schema_validation_error"
DECODE_ERROR = "decode_error"
FLUSH_FAILED = "flush_failed_exhausted"


def to_dead_letters(
    df: DataFrame,
    *,
    letter_id: ColumnOrName,
    reason: ColumnOrName,
    error: ColumnOrName,
    raw: ColumnOrName,
    time: str,
    topic: str = KLINE_TOPIC,
) -> DataFrame:
    """Convert rows to dead letters. The ID and time come from the input, so a retried batch gives identical output."""
    return df.select(
        as_column(letter_id).alias("letter_id"),
        as_column(reason).alias("reason"),
        as_column(error).alias("error_text"),
        to_base64(F.coalesce(raw, F.lit(""))).alias("raw_b64"),
        F.lit(topic).alias("topic"),
        format_iso(time).alias("ts_utc"),
    )
