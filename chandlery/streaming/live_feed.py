"""End-to-end live pipeline: WebSocket messages flow through the publisher, topic and consumer into the tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.candles import SERIES_KEY
from chandlery.sources.lake import Lake
from chandlery.sources.landing import stream_landed
from chandlery.streaming.consumer import start_consumer
from chandlery.streaming.publisher import lake_topic, start_publisher


def run_live_feed(lake: Lake, data_dir: str) -> None:
    """Ingest the WebSocket messages that have landed since the last run into the lake."""
    topic = lake_topic(lake)
    start_publisher(
        stream_landed(lake.spark, data_dir, "ws_messages"), lake, topic
    ).awaitTermination()
    start_consumer(topic.subscribe(lake.spark), lake).awaitTermination()


def series_totals(lake: Lake) -> DataFrame:
    """Return live, bronze and silver totals and the last price per live series, for reconciliation after a restart."""
    live_df = (
        lake.live_klines.read()
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("live_rows"),
            F.count_if(F.col("is_closed") == 0).alias("open_rows"),
            F.max("open_time").alias("last_open_time"),
            F.max_by("close_price", "open_time").alias("last_price"),
        )
    )
    bronze_df = (
        lake.bronze_klines.read()
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("bronze_rows"))
    )
    silver_df = (
        lake.silver_klines.read()
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("silver_rows"), F.sum("volume").alias("silver_volume"))
    )
    metric_cols = ("bronze_rows", "silver_rows", "silver_volume")
    return (
        live_df.join(bronze_df, list(SERIES_KEY), "left")
        .join(silver_df, list(SERIES_KEY), "left")
        .fillna(0, metric_cols)
        .select(
            *SERIES_KEY,
            "live_rows",
            "open_rows",
            *metric_cols,
            "last_open_time",
            "last_price"
        )
    )
