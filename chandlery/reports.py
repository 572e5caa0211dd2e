"""Registry of reports and their display sort orders.

Report functions return unsorted DataFrames, so callers that join or store a report avoid the cost of a sort.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.dashboards import coins, history, live
from chandlery.quality import candles, freshness, gate, listings, model_tests
from chandlery.research import (
    anomalies,
    bars,
    correlation,
    distributions,
    exchanges,
    learning,
    movers,
    rates,
    screener,
    signals,
    volatility,
    volume,
)
from chandlery.sources.history import FULL_SCOPE, Scope


class Report(NamedTuple):
    """A report function and its sort keys as SQL expressions; a leading '-' means descending.

    Nulls sort last. Ties are broken by the report's columns, from left to right.
    """

    compute: Callable[[SparkSession, str, Scope], DataFrame]
    order: Sequence[str] = ()

    @property
    def summary(self) -> str:
        return self.compute.__doc__.splitlines()[0]

    def run(
        self, spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
    ) -> DataFrame:
        """Compute the report and apply its sort order."""
        df = self.compute(spark, data_dir, scope)
        return df.orderBy(
            *[
                (
                    F.expr(key[1:]).desc_nulls_last()
                    if key.startswith("-")
                    else F.expr(key).asc_nulls_last()
                )
                for key in (*self.order, *df.columns)
            ]
        )


REPORTS = {
    report.compute.__name__: report
    for report in (
        Report(movers.top_movers, ["mover_rank"]),
        Report(movers.symbol_movers, ["-pct_change_24h"]),
        Report(movers.active_symbols, ["-qvol_24h"]),
        Report(movers.breakout_candidates, ["setup", "pct_from_high"]),
        Report(movers.rebased_performance),
        Report(volume.unusual_volume, ["-volume_zscore"]),
        Report(volume.price_volume_divergence, ["-hour_start", "-abs(vol_zscore)"]),
        Report(volume.hourly_quote_volume),
        Report(volume.intraday_volume_profile),
        Report(volume.volume_share, ["-total_vol_m"]),
        Report(volatility.realized_volatility_scan, ["-vol_7d_pct"]),
        Report(volatility.volatility_timeline),
        Report(volatility.regime_summary, ["-vol_30d_pct"]),
        Report(volatility.regime_map, ["-vol_30d_pct"]),
        Report(volatility.risk_return, ["-return_30d"]),
        Report(anomalies.intraday_range_anomalies, ["-range_zscore"]),
        Report(
            anomalies.long_wick_scan, ["-greatest(upper_wick_ratio, lower_wick_ratio)"]
        ),
        Report(anomalies.anomaly_feed, ["-event_time"]),
        Report(distributions.candle_statistics),
        Report(distributions.bull_bear_ratio, ["-pct_bull"]),
        Report(distributions.return_histogram),
        Report(distributions.return_quantiles),
        Report(bars.hourly_bars),
        Report(bars.resample_candles),
        Report(bars.trades_to_candles),
        Report(correlation.return_correlation),
        Report(correlation.correlation_clusters, ["-cluster_size", "cluster_symbol"]),
        Report(exchanges.exchange_spread_snapshot, ["-spread_pct"]),
        Report(exchanges.exchange_spread_history),
        Report(exchanges.exchange_comparison, ["symbol"]),
        Report(rates.usdt_rates, ["hops"]),
        Report(signals.signal_history),
        Report(signals.signal_outcomes),
        Report(screener.daily_market_scan, ["-quote_volume_24h"]),
        Report(screener.asset_profile, ["market_cap_rank"]),
        Report(learning.regime_clusters),
        Report(learning.volatility_forecast),
        Report(history.daily_klines),
        Report(history.dash_price_volume),
        Report(history.dash_volatility),
        Report(history.dash_regime_table, ["place"]),
        Report(history.market_overview, ["-trade_date"]),
        Report(live.dash_live_prices, ["-updated_at"]),
        Report(live.dash_signal_feed, ["place"]),
        Report(coins.top_coins, ["-snapshot_date"]),
        Report(gate.data_quality_run),
        Report(model_tests.dq_model_tests, ["-failed_rows"]),
        Report(freshness.data_health),
        Report(freshness.dq_freshness, ["-seconds_stale"]),
        Report(freshness.dq_row_count, ["candles_24h"]),
        Report(freshness.candle_gaps, ["-missing_minutes"]),
        Report(freshness.ingest_lag_quantiles, ["-trade_date"]),
        Report(freshness.distinct_trade_counts, ["-hour_start"]),
        Report(candles.dq_candle_rules),
        Report(candles.dq_duplicate_versions, ["-variant_count"]),
        Report(listings.dq_relationships, ["-candle_count"]),
        Report(listings.symbol_resolution),
        Report(listings.symbol_rule_audit),
        Report(listings.failed_fetches, ["-run_at"]),
    )
}
