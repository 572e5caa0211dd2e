"""Referential integrity checks across symbols, markets, exchanges and coins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.symbols import from_socket_symbol
from chandlery.operators.joins import join_salted
from chandlery.sources.coins import read_listings
from chandlery.sources.history import FULL_SCOPE, Scope, open_history
from chandlery.sources.landing import read_landed
from chandlery.sources.markets import resolve_symbols
from chandlery.sources.pages import FETCH_KEY, list_fetches, read_pages


def dq_relationships(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return stored markets with an unknown exchange, no listing, or a base asset missing from every provider."""
    markets = (
        open_history(spark, data_dir, scope)
        .keys()
        .groupBy(*MARKET_KEY)
        .agg(F.count("*").alias("candle_count"))
    )
    listings = read_landed(spark, data_dir, "markets").select(
        *MARKET_KEY, F.upper("base_asset").alias("ticker")
    )
    exchanges = read_landed(spark, data_dir, "exchanges").selectExpr(
        "exchange_id AS exchange", "true AS has_exchange"
    )
    coins = read_listings(spark, data_dir).selectExpr(
        "symbol AS ticker", "true AS has_coin"
    )

    joined = markets.join(listings, list(MARKET_KEY), "left")
    joined = join_salted(joined, exchanges.distinct(), ["exchange"], "symbol", "left")
    joined = join_salted(joined, coins.distinct(), ["ticker"], "symbol", "left")
    violations = F.array(
        F.when(F.isnull("has_exchange"), "unknown_exchange"),
        F.when(F.isnull("ticker"), "unlisted_market").when(
            F.isnull("has_coin"), "unknown_coin"
        ),
    )
    return joined.select(
        *MARKET_KEY,
        F.explode(F.array_compact(violations)).alias("problem"),
        "candle_count"
    )


def symbol_resolution(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Resolve each raw symbol in the landed pages to a market and report the rule that matched."""
    raw_symbols = (
        read_pages(spark, data_dir)
        .groupBy("exchange", "raw_symbol")
        .agg(F.count("*").alias("page_count"))
    )
    resolved = resolve_symbols(
        raw_symbols, read_landed(spark, data_dir, "markets")
    ).where(scope.covers())
    return resolved.select(
        "exchange", "raw_symbol", "symbol", "matched_by", "page_count"
    )


def failed_fetches(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the landed fetches that a backfill skips because a page failed, each with its first error."""
    fetches = list_fetches(
        read_pages(spark, data_dir), read_landed(spark, data_dir, "markets")
    ).where(scope.covers())
    return fetches.where(F.col("failed_pages") > 0).select(
        *FETCH_KEY, "symbol", "page_count", "failed_pages", "error_text"
    )


def symbol_rule_audit(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Check whether the stream's suffix-based parsing produces the listed symbol for each market.

    A mismatch splits a market's streamed and backfilled candles into two separate series.
    """
    socket_symbol = F.upper(F.concat("base_asset", "quote_asset"))
    stream_symbol = from_socket_symbol(socket_symbol)
    verdict = (
        F.when(stream_symbol == F.col("symbol"), "same")
        .when(stream_symbol == socket_symbol, "unsplit")
        .otherwise("different")
    )
    markets = read_landed(spark, data_dir, "markets").where(scope.covers())
    return markets.select(
        *MARKET_KEY,
        socket_symbol.alias("socket_symbol"),
        stream_symbol.alias("stream_symbol"),
        verdict.alias("verdict")
    )
