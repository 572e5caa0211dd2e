"""Sketches and ML models give approximate results, so check them against exact baselines and invariants."""

import math

import numpy as np
import pandas as pd
import pytest

from chandlery.definitions import get_definition, with_dependencies
from chandlery.quality.freshness import distinct_trade_counts, ingest_lag_quantiles
from chandlery.research.distributions import return_quantiles
from chandlery.research.learning import (
    cluster_rows,
    regime_clusters,
    volatility_forecast,
)
from tests.support import (
    Landing,
    at_minute,
    candle,
    make_daily_candles,
    collect_dicts,
    query_duckdb,
    make_trade,
    values,
)


def assert_quantile(
    estimate: float, sorted_values: list[float], quantile: float, slack: float
) -> None:
    min_rank = math.floor((quantile - slack) * len(sorted_values))
    max_rank = math.ceil((quantile + slack) * len(sorted_values)) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )


@pytest.fixture
def many_candles(landing):
    """Write more candles than a sketch stores exactly, across files, with duplicates, early arrivals and a zero open price."""
    rng = np.random.default_rng(8)
    for batch in np.split(np.arange(60_000), 4):
        closes, delays = 100 + rng.standard_t(3, len(batch)), rng.exponential(
            3, len(batch)
        )
        rows = [
            candle(
                n / 50, close, open_price=100.0, ingested_at=at_minute(n / 50 + delay)
            )
            for n, close, delay in zip(batch.tolist(), closes, delays)
        ]
        landing.add("bronze_klines", rows + rows[:50])
    return landing.add(
        "bronze_klines",
        [candle(0, exchange="south"), candle(1, exchange="south", open_price=0.0)],
    )


def test_return_quantiles_are_within_rank_tolerance(spark, many_candles):
    query = with_dependencies(
        "-- uses: minute_candles\n"
        "SELECT exchange, list_sort(list((close_price - open_price) / open_price * 100)) AS returns "
        "FROM minute_candles WHERE open_price <> 0 GROUP BY exchange"
    )
    exact_returns = {
        row["exchange"]: row["returns"] for row in query_duckdb(many_candles, query)
    }
    for row in return_quantiles(spark, many_candles).collect():
        returns = exact_returns.pop(row.exchange)
        assert (row.candle_count, row.min_pct, row.max_pct) == (
            len(returns),
            returns[0],
            returns[-1],
        )
        for percentile in (1, 5, 50, 95, 99):
            assert_quantile(
                row[f"p{percentile:02}_pct"], returns, percentile / 100, slack=0.002
            )
    assert not exact_returns


def test_lag_quantiles_are_within_rank_tolerance(spark, many_candles):
    query = """
        SELECT exchange, list_sort(list(lag)) AS lags
        FROM (SELECT exchange, (epoch_us(min(ingested_at)) - 1000 * (open_time + 60000)) / 1e6 AS lag
              FROM bronze_klines GROUP BY exchange, open_time)
        GROUP BY exchange"""
    exact_lags = {
        row["exchange"]: row["lags"] for row in query_duckdb(many_candles, query)
    }
    for row in ingest_lag_quantiles(spark, many_candles).collect():
        lags = exact_lags.pop(row.exchange)
        assert (row.candle_count, row.max_lag_s) == (len(lags), lags[-1])
        assert row.late_count == sum(lag > 300 for lag in lags)
        for percentile in (50, 95, 99):
            assert_quantile(
                row[f"p{percentile}_lag_s"], lags, percentile / 100, slack=0.005
            )
    assert not exact_lags


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, landing
):
    trades = [
        make_trade(trade_id, 1, symbol=f"S{symbol}/USDT")
        for symbol in range(400)
        for trade_id in range(100)
    ]
    trades.append(make_trade(1, 61, price=0.0))
    count_columns = ("row_count", "approx_trades", "approx_markets")
    baseline = values(
        distinct_trade_counts(spark, landing.add("bronze_trades", trades)),
        *count_columns,
    )
    with_duplicates = values(
        distinct_trade_counts(spark, landing.add("bronze_trades", trades[::-1])),
        *count_columns,
    )
    assert baseline == [
        (1, 1, 1),
        (40_000, pytest.approx(40_000, rel=0.03), pytest.approx(400, abs=2)),
    ]
    assert with_duplicates == [
        (2 * row_count, *estimates) for row_count, *estimates in baseline
    ]


def assert_valid_clustering(
    pdf: pd.DataFrame, features: list[str], order_by: str
) -> None:
    stddev = pdf[features].std(ddof=0).where(pdf[features].nunique() > 1, np.inf)
    points = (pdf[features] - pdf[features].mean()) / stddev
    centroids = points.groupby(pdf["cluster_no"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(pdf)), pdf["cluster_no"]]
    assert list(centroids.index) == list(range(min(4, len(points.drop_duplicates()))))
    assert centroids[order_by].is_monotonic_increasing
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert pdf["centre_distance"].to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert pdf.groupby(features)["cluster_no"].nunique().max() == 1


@pytest.mark.parametrize(
    "points", [[1.0] * 5, [1.0, 1.0, 2.0, 9.0], [0.0] * 300 + [1e-3, 2e-3, 500.0]]
)
def test_clustering_handles_few_distinct_points(spark, points):
    df = spark.createDataFrame([(x, 0.1) for x in points], "x double, constant double")
    clustered_pdf = pd.DataFrame(
        collect_dicts(cluster_rows(df, ["x", "constant"], 4, number_by="x"))
    )
    assert_valid_clustering(clustered_pdf, ["x", "constant"], "x")


def forecast_errors(spark, data_dir: str) -> tuple[float, float, float]:
    """Return the holdout RMSE of the forecast, an OLS baseline and a naive baseline that repeats the last week."""
    features = ["realized_vol_7d", "realized_vol_30d"]
    join_keys = ["exchange", "symbol", "window_start"]
    mart = pd.DataFrame(
        query_duckdb(data_dir, get_definition("mart_volatility"))
    ).dropna(subset=features)
    week = pd.Timedelta(days=7)
    labels = mart[join_keys].assign(
        window_start=mart["window_start"] - week, actual_vol=mart["realized_vol_7d"]
    )
    samples = mart.merge(labels, on=join_keys, how="left").assign(intercept=1.0)
    cutoff = mart["window_start"].max() - 3 * week
    training = samples[samples["window_start"] + week <= cutoff].dropna()
    holdout = samples[samples["window_start"] > cutoff]
    weights = np.linalg.lstsq(
        training[[*features, "intercept"]], training["actual_vol"]
    )[0]

    def rmse(predicted: pd.Series, actual: pd.Series) -> float:
        return math.sqrt(((predicted - actual) ** 2).mean())

    forecast = pd.DataFrame(collect_dicts(volatility_forecast(spark, data_dir)))
    assert (len(forecast), forecast["actual_vol"].sum()) == (
        len(holdout),
        pytest.approx(holdout["actual_vol"].sum()),
    )
    ols_predictions = holdout[[*features, "intercept"]] @ weights
    actual = holdout["actual_vol"]
    forecast_rmse = rmse(forecast["forecast_vol"], forecast["actual_vol"])
    return (
        forecast_rmse,
        rmse(ols_predictions, actual),
        rmse(holdout["realized_vol_7d"], actual),
    )


def test_forecast_matches_ols_and_beats_naive_baseline_on_holdout(spark, data_dir):
    forecast_rmse, ols_rmse, naive_rmse = forecast_errors(spark, data_dir)
    assert forecast_rmse <= 1.001 * ols_rmse
    assert forecast_rmse < naive_rmse


@pytest.mark.concurrent
@pytest.mark.parametrize("pattern", ["alternating weeks", "lasting shift"])
def test_forecast_rmse_stays_near_ols_under_regime_shifts(spark, tmp_path, pattern):
    day = np.arange(98)
    landing = Landing(tmp_path / pattern.split()[0])
    is_volatile = day // 7 % 2 if pattern == "alternating weeks" else day > 55
    returns = np.random.default_rng(3).normal(
        0, np.where(is_volatile, 0.08, 0.005), (10, len(day))
    )
    for index, closes in enumerate(np.exp(returns.cumsum(axis=1))):
        landing.add(
            "bronze_klines", make_daily_candles(closes.tolist(), symbol=f"{index}/USDT")
        )
    forecast_rmse, ols_rmse, _ = forecast_errors(spark, landing.path)
    assert forecast_rmse <= 1.1 * ols_rmse


def test_forecast_has_no_lookahead_bias(spark, tmp_path):
    closes = (
        100 * np.exp(np.cumsum(np.random.default_rng(2).normal(0, 0.03, 60)))
    ).tolist()
    forecasts = []
    for scenario, prices in {
        "calm": closes,
        "crash": [*closes[:50], *[close / 3 for close in closes[50:]]],
    }.items():
        landing_dir = Landing(tmp_path / scenario).add(
            "bronze_klines", make_daily_candles(prices)
        )
        forecasts.append(
            values(
                volatility_forecast(spark, landing_dir), "trade_date", "forecast_vol"
            )
        )
    assert forecasts[0][:11] == forecasts[1][:11]
    assert forecasts[0][11:] != forecasts[1][11:]


def test_forecast_falls_back_to_last_week_without_training_data(spark, landing):
    forecast = volatility_forecast(
        spark, landing.add("bronze_klines", make_daily_candles([1.0, 2.0, 3.0]))
    )
    assert values(forecast, "forecast_vol") == values(forecast, "realized_vol_7d") != []
