"""Conversion rates from every traded asset to a common currency."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.times import DAY
from chandlery.operators.bars import overall_bar
from chandlery.operators.joins import join_salted
from chandlery.session import materialize
from chandlery.sources.history import FULL_SCOPE, Scope, open_history
from chandlery.sources.landing import read_landed


def usdt_rates(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the USDT rate of every asset traded in the last 24 hours, to compare volume across quote currencies."""
    candles_df = (
        open_history(spark, data_dir, scope)
        .minutes("close_price", last=DAY)
        .where(F.col("close_price") > 0)
    )
    prices_df = overall_bar(candles_df).join(
        read_landed(spark, data_dir, "markets"), list(MARKET_KEY)
    )
    return conversion_rates(prices_df, "USDT").withColumnRenamed("rate", "usdt_rate")


def conversion_rates(prices_df: DataFrame, currency: str) -> DataFrame:
    """Return each asset's `rate` in `currency`, the number of `hops` to it and the `market_count` used for the rate.

    Runs a breadth-first search from `currency` until no new assets are found. An asset's rate is the mean of the rates
    implied by its markets with assets one hop closer. Unreachable assets have null `hops` and `rate`.
    """
    edge_pair = F.stack(
        F.lit(2),
        "base_asset",
        "quote_asset",
        F.lit(True),
        "quote_asset",
        "base_asset",
        F.lit(False),
    ).alias("asset", "via", "is_base")
    edges_df = materialize(
        prices_df.select(
            edge_pair, "close_price", F.hash(*MARKET_KEY).alias("market_hash")
        )
    )
    assets_df = edges_df.select("asset").distinct()
    levels = [
        assets_df.where(F.col("asset") == currency).select(
            "asset",
            F.lit(0).alias("hops"),
            F.lit(1.0).alias("rate"),
            F.lit(0).cast("bigint").alias("market_count"),
        )
    ]
    while not levels[-1].isEmpty():
        # Edges are bidirectional, so visited neighbours can only be in the current or previous level.
        visited_df = reduce(DataFrame.union, levels[-2:])
        levels.append(
            materialize(
                _neighbour_rates(edges_df, levels[-1], len(levels)).join(
                    visited_df, "asset", "left_anti"
                )
            )
        )
    return assets_df.join(reduce(DataFrame.union, levels), "asset", "left").fillna(
        {"market_count": 0}
    )


def _neighbour_rates(
    edges_df: DataFrame, frontier_df: DataFrame, hops: int
) -> DataFrame:
    rate, price = F.col("rate"), F.col("close_price")
    return (
        join_salted(
            edges_df,
            frontier_df.select(F.col("asset").alias("via"), "rate"),
            ["via"],
            "market_hash",
        )
        .groupBy("asset")
        .agg(
            F.lit(hops).alias("hops"),
            F.avg(F.when(F.col("is_base"), price * rate).otherwise(rate / price)).alias(
                "rate"
            ),
            F.count("*").alias("market_count"),
        )
    )
