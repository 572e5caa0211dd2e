"""Build and refresh the research watchlists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.symbols import base_ticker
from chandlery.functions.times import timestamp_of
from chandlery.models.dimensions import coin_dimension, top_coin_per_ticker
from chandlery.models.volume import SPIKE_ZSCORE
from chandlery.operators.joins import join_salted
from chandlery.plans.silver import load_candle_history
from chandlery.research.screener import screen_markets
from chandlery.research.volatility import HIGH_VOLATILITY
from chandlery.sources.coins import read_listings
from chandlery.sources.history import CandleHistory
from chandlery.sources.lake import Lake

MAJOR_RANK = 20
# Ratio of 7-day to 30-day volatility above which volatility is considered expanding.
EXPANDING_RATIO = 1.5


def build_watchlist_entries(screened_markets: DataFrame, coins: DataFrame) -> DataFrame:
    """Assign screened markets that traded in the last 24 hours to watchlists, each with a `reason` and `score`.

    'majors' covers the top 20 coins by market cap, and 'high_volatility' covers annualised volatility above 60%.
    'research_candidates' uses the first matching reason: a breakout on rising volume, unusual volume in the last hour,
    or expanding volatility.
    """
    rules = {
        "majors": _reason_when(
            "market_cap_rank", F.col("market_cap_rank") <= MAJOR_RANK, "market_cap_rank"
        ),
        "high_volatility": _reason_when(
            "volatility_30d",
            F.col("vol_30d_pct") > HIGH_VOLATILITY * 100,
            "vol_30d_pct",
        ),
        "research_candidates": F.coalesce(
            _reason_when(
                "breakout", F.col("setup") == "near_high_high_vol", "pct_change_24h"
            ),
            _reason_when(
                "unusual_volume", F.col("volume_zscore") > SPIKE_ZSCORE, "volume_zscore"
            ),
            _reason_when(
                "expanding_volatility",
                F.col("vol_ratio") > EXPANDING_RATIO,
                "vol_ratio",
            ),
        ),
    }
    entries = F.explode(
        F.create_map(
            *[col for name, entry in rules.items() for col in (F.lit(name), entry)]
        )
    )
    active_markets = screened_markets.where(F.isnotnull("quote_volume_24h")).withColumn(
        "ticker", base_ticker("symbol")
    )
    return (
        join_salted(
            active_markets, top_coin_per_ticker(coins), ["ticker"], "symbol", "left"
        )
        .select(*MARKET_KEY, "coin_id", entries.alias("watchlist", "entry"))
        .where(F.isnotnull("entry"))
        .select("watchlist", *MARKET_KEY, "coin_id", "entry.*")
    )


def refresh_watchlists(lake: Lake, history: CandleHistory, coins: DataFrame) -> None:
    """Overwrite the stored watchlists, preserving `listed_since` for markets that remain on a list."""
    join_keys = ["watchlist", *MARKET_KEY]
    now = timestamp_of(F.lit(history.now_ms))
    previous_entries = lake.watchlists.read().select(*join_keys, "listed_since")
    entries = build_watchlist_entries(screen_markets(history), coins).join(
        previous_entries, join_keys, "left"
    )
    lake.watchlists.replace(
        entries.withColumns(
            {"listed_since": F.least("listed_since", now), "refreshed_at": now}
        )
    )


def research_watchlists(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh and return the watchlists of majors, high-volatility markets and research candidates."""
    lake = Lake(spark, lake_dir)
    refresh_watchlists(
        lake,
        load_candle_history(spark, data_dir, lake_dir),
        coin_dimension(read_listings(spark, data_dir)),
    )
    return lake.watchlists.read().drop("edition")


def _reason_when(reason: str, condition: Column, score_col: str) -> Column:
    return F.when(
        condition,
        F.struct(
            F.lit(reason).alias("reason"),
            F.col(score_col).cast("double").alias("score"),
        ),
    )
