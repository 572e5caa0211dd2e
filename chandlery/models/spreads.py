"""Cross-exchange close price spreads for each symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.numbers import pct_change


def minute_spreads(closes: DataFrame) -> DataFrame:
    """Return the lowest and highest positive close, their exchanges and the spread, per symbol and `open_ms`.

    Prices aren't forward-filled, so only exchanges with a candle at that exact time are included. Ties go to the
    exchange that sorts first.
    """
    close = F.when(F.col("close_price") > 0, F.col("close_price"))
    return (
        closes.groupBy("open_ms", "symbol")
        .agg(
            F.count("*").alias("reporting_count"),
            F.count(close).alias("exchange_count"),
            F.min(F.when(close.isNotNull(), F.struct(close, "exchange")))[
                "exchange"
            ].alias("low_exchange"),
            F.min(close).alias("low_close"),
            F.min(F.when(close.isNotNull(), F.struct(-close, "exchange")))[
                "exchange"
            ].alias("high_exchange"),
            F.max(close).alias("high_close"),
        )
        .withColumn("spread_pct", pct_change("low_close", "high_close"))
    )
