"""Correlation and clustering of daily returns across the symbols of each exchange."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.numbers import log_return
from chandlery.functions.times import DAY
from chandlery.models.candles import daily_bars
from chandlery.operators.correlation import cluster_by_correlation, correlation_matrix
from chandlery.operators.joins import join_salted
from chandlery.research import MONTH
from chandlery.session import materialize
from chandlery.sources.history import FULL_SCOPE, CandleHistory, Scope, open_history

# Minimum correlation and number of overlapping days required to link two symbols.
LINK_CORRELATION, LINK_MIN_DAYS = 0.8, 10


def return_correlation(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute each exchange's correlation matrix of daily log returns over the last 30 days, one row per cell.

    An exchange's calendar consists of the days on which any of its symbols traded. Only days on which every symbol
    has a return are included, so all cells use the same sample. The matrix grows quadratically with the number of
    symbols: for a large exchange, narrow the scope or use `correlation_clusters`.
    """
    closes = _daily_closes(open_history(spark, data_dir, scope))
    returns = F.transform(
        "steps", lambda day_pair: _return_between(day_pair["previous"], day_pair["day"])
    )
    series = join_salted(closes, _common_day_pairs(closes), ["exchange"], "symbol")
    return correlation_matrix(
        _as_series(series, returns), max_length=MONTH // DAY
    ).toDF("exchange", "symbol_a", "symbol_b", "day_count", "correlation")


def correlation_clusters(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Cluster each exchange's symbols into connected components by daily return correlation over the last 30 days.

    Each pair is compared on its overlapping days, so a newly listed symbol doesn't truncate the others' history.
    """
    history = open_history(spark, data_dir, scope)
    closes = _daily_closes(history)
    today_ms = history.now_ms - history.now_ms % DAY
    days = F.sequence(F.lit(today_ms - MONTH + DAY), F.lit(today_ms), F.lit(DAY))
    returns = F.transform(days, lambda day: _return_between(day - DAY, day))
    series = join_salted(closes, _symbol_counts(closes), ["exchange"], "symbol")
    clusters = cluster_by_correlation(
        _as_series(series, returns), LINK_CORRELATION, LINK_MIN_DAYS
    )
    return clusters.select("group", "name", "root", "cluster_size", "link_count").toDF(
        *MARKET_KEY, "cluster_symbol", "cluster_size", "link_count"
    )


def _daily_closes(history: CandleHistory) -> DataFrame:
    """Return one row per market with `closes`, a map from day start to close price with at most 31 entries."""
    bars = daily_bars(history.minutes("close_price", last=MONTH))
    closes = F.map_from_entries(F.collect_list(F.struct("open_ms", "close_price")))
    return materialize(bars.groupBy(*MARKET_KEY).agg(closes.alias("closes")))


def _return_between(start_day: Column, end_day: Column) -> Column:
    return log_return(
        F.try_element_at("closes", start_day), F.try_element_at("closes", end_day)
    )


def _symbol_counts(closes: DataFrame) -> DataFrame:
    return closes.groupBy("exchange").agg(F.count("*").alias("group_size"))


def _common_day_pairs(closes: DataFrame) -> DataFrame:
    """Return each exchange's `steps`: pairs of consecutive trading days where every symbol has a price on both."""
    calendars = (
        closes.select("exchange", F.explode("closes").alias("day", "close"))
        .groupBy("exchange", "day")
        .agg(F.count_if(F.col("close") > 0).alias("priced"))
        .groupBy("exchange")
        .agg(F.sort_array(F.collect_list(F.struct("day", "priced"))).alias("calendar"))
    )

    def to_day_pair(previous: Column, current: Column) -> Column:
        is_complete = (previous["priced"] == F.col("group_size")) & (
            current["priced"] == F.col("group_size")
        )
        return F.when(
            is_complete,
            F.struct(previous["day"].alias("previous"), current["day"].alias("day")),
        )

    day_pairs = F.array_compact(
        F.zip_with("calendar", F.slice("calendar", 2, F.size("calendar")), to_day_pair)
    )
    return calendars.join(_symbol_counts(closes), "exchange").select(
        "exchange", "group_size", day_pairs.alias("steps")
    )


def _as_series(markets: DataFrame, returns: Column) -> DataFrame:
    return markets.select(
        F.col("exchange").alias("group"),
        F.col("symbol").alias("name"),
        returns.alias("values"),
        "group_size",
    )
