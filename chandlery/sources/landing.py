"""Readers for the landing zone, which holds the raw inputs written by the collectors.

Each input is a file or a directory named `<name>.parquet`, or `<name>.json` for JSON Lines. Schemas are
declared, never inferred. Time columns of type bigint are epoch milliseconds; all times are UTC.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.sources.files import exists, is_dir

log = logging.getLogger(__name__)

SCHEMAS = {
    "bronze_klines": """
        ingested_at timestamp_ntz, exchange string, symbol string, timeframe string, open_time bigint,
        open_price double, high_price double, low_price double, close_price double, volume double,
        close_time bigint, quote_asset_volume double, trade_count int, source_file string""",
    "ohlcv_pages": """
        page_id bigint, exchange string, raw_symbol string, timeframe string, run_at timestamp_ntz, since_ms bigint,
        candles array<struct<open_time: bigint, open_price: double, high_price: double, low_price: double,
                             close_price: double, volume: double>>,
        error_text string""",
    "ws_messages": "message_id bigint, exchange string, received_at timestamp_ntz, body string",
    "kline_records": "record_id bigint, record_key string, published_at timestamp_ntz, payload string",
    "dead_letters": "letter_id bigint, reason string, error_text string, raw_b64 string, topic string, ts_utc string",
    "bronze_trades": """
        ingested_at timestamp_ntz, exchange string, symbol string, trade_id string, price double, quantity double,
        trade_time bigint, is_buyer_maker int""",
    "coin_snapshots": """
        snapshot_id bigint, provider string, snapshot_date date, ingested_at timestamp_ntz, payload string""",
    "markets": """
        exchange string, symbol string, native_id string, base_asset string, quote_asset string, is_active boolean""",
    "exchanges": "exchange_id string, exchange_name string, country string, updated_at timestamp_ntz",
}

_FORMATS = ("parquet", "json")


def has_landed(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input `name` exists in the landing zone."""
    return any(
        exists(spark, f"{data_dir}/{name}.{file_format}") for file_format in _FORMATS
    )


def read_landed(
    spark: SparkSession, data_dir: str, name: str, files: list[str] | None = None
) -> DataFrame:
    """Read the input `name`, optionally restricted to `files`."""
    file_format = _detect_format(spark, data_dir, name)
    path = f"{data_dir}/{name}.{file_format}"
    # Set basePath so partition columns are still discovered when reading individual files.
    options = {"basePath": path} if files and is_dir(spark, path) else {}
    return spark.read.load(
        path if files is None else files, file_format, SCHEMAS[name], **options
    )


def list_landed_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the `path`, `size` and `modified_ms` of each file of the input `name` without opening any files."""
    path = f"{data_dir}/{name}.{_detect_format(spark, data_dir, name)}"
    files = spark.read.load(path, "binaryFile")
    return files.select(
        "path",
        F.col("length").alias("size"),
        F.unix_millis("modificationTime").alias("modified_ms"),
    )


def max_landed_value(
    spark: SparkSession, data_dir: str, name: str, column: str
) -> int | None:
    """Return the maximum of an integer column, using Parquet footer statistics if every file has them.

    Only the V2 Parquet reader supports aggregate pushdown. It is enabled by config, so a separate session is used.
    """
    pushdown_session = spark.newSession()
    pushdown_session.conf.set("spark.sql.sources.useV1SourceList", "json")
    pushdown_session.conf.set("spark.sql.parquet.aggregatePushdown", True)
    try:
        return (
            read_landed(pushdown_session, data_dir, name).agg(F.max(column)).first()[0]
        )
    except (Py4JJavaError, PySparkException):
        log.info(
            "the footers of %s don't give the greatest %s, so the column is read",
            name,
            column,
        )
        return read_landed(spark, data_dir, name).agg(F.max(column)).first()[0]


def stream_landed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the input `name` as a file stream.

    By default a micro-batch includes all pending files, so row order across them doesn't matter. Set
    `files_per_batch` to process a backlog in smaller batches, provided the files were written in feed order.
    """
    file_format = _detect_format(spark, data_dir, name)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # Use a glob pattern so the path can be either a single file or a directory.
    return spark.readStream.load(
        f"{data_dir}/{{{name}.{file_format}}}", file_format, SCHEMAS[name], **options
    )


def _detect_format(spark: SparkSession, data_dir: str, name: str) -> str:
    for file_format in _FORMATS:
        if exists(spark, f"{data_dir}/{name}.{file_format}"):
            return file_format
    raise FileNotFoundError(f"no input named {name} in {data_dir}")
