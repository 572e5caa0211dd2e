"""Tests for research reports on synthetic price series with known results, covering all labels and window boundaries."""

import math
import statistics

import pyarrow.parquet as pq
import pytest

from chandlery import Scope
from chandlery.reports import REPORTS
from chandlery.research import (
    anomalies,
    correlation,
    distributions,
    exchanges,
    movers,
    rates,
    signals,
    volatility,
    volume,
)
from chandlery.sources.history import open_history
from tests.support import (
    MINUTES_PER_DAY,
    assert_matches_reference_sql,
    at_minute,
    candle,
    make_daily_candles,
    collect_map,
    market,
    values,
)


def make_zigzag_closes(
    amplitude: float, total_return: float, days: int = 31
) -> list[float]:
    """Return daily closes that compound to `total_return` and deviate from the trend by `amplitude` every other day."""
    return [
        100 * (1 + total_return) ** (day / (days - 1)) * (1 + amplitude * (day % 2))
        for day in range(days)
    ]


def test_deduplication_keeps_latest_version_and_breaks_ties_by_value(spark, landing):
    versions = [
        candle(0, 9.0),
        candle(0, 2.0, ingested_at=at_minute(5)),
        candle(0, 3.0, ingested_at=at_minute(5), volume=0.0),
    ]
    history = open_history(
        spark,
        landing.add(
            "bronze_klines", [*versions, *versions, candle(0, 7.0, timeframe="1M")]
        ),
    )
    assert values(
        history.minutes("close_price", "volume"), "close_price", "volume"
    ) == [(3.0, 0.0)]
    assert collect_map(history.candles(), "timeframe", "close_price") == {
        "1m": 3.0,
        "1M": 7.0,
    }


def test_time_window_is_inclusive_and_respects_scope(spark, landing):
    rows = [
        candle(minute, float(close))
        for close, minute in enumerate([-0.001, 0, MINUTES_PER_DAY, 2_000], 1)
    ]
    input_dir = landing.add(
        "bronze_klines",
        [*rows, candle(9, exchange="south"), candle(9, symbol="BBB/USDT")],
    )
    scope = Scope(
        as_of=at_minute(MINUTES_PER_DAY), exchange="north", symbols=["AAA/USDT"]
    )
    movers_df = movers.top_movers(spark, input_dir, scope)
    assert values(movers_df, "open_24h", "close_24h", "pct_change_24h") == [
        (2.0, 3.0, 50.0)
    ]


@pytest.mark.parametrize("has_statistics", [True, False])
def test_now_ms_is_max_open_time_across_timeframes(
    spark, landing, tmp_path, has_statistics
):
    landing.add("bronze_klines", [candle(5), candle(9, timeframe="1h"), candle(7)])
    candles = pq.read_table(f"{landing.path}/bronze_klines.parquet")
    pq.write_table(
        candles,
        tmp_path / "bronze_klines.parquet",
        row_group_size=1,
        write_statistics=has_statistics,
    )
    assert open_history(spark, str(tmp_path)).now_ms == candle(9)["open_time"]


def test_volatility_matches_manual_calculation(spark, landing):
    rows = make_daily_candles([100.0, 110.0, None, 99.0, 0.0]) + make_daily_candles(
        [5.0], symbol="NEW/USDT"
    )
    volatility_df = volatility.realized_volatility_scan(
        spark, landing.add("bronze_klines", rows)
    )
    expected = (
        statistics.stdev([0, math.log(1.1), math.log(0.9), 0]) * math.sqrt(365) * 100
    )
    assert collect_map(volatility_df, "symbol", "vol_7d_pct") == {
        "AAA/USDT": pytest.approx(expected, abs=1e-4),
        "NEW/USDT": None,
    }
    assert collect_map(volatility_df, "symbol", "atr_14d") == {
        "AAA/USDT": (0 + 10 + 11 + 99) / 4,
        "NEW/USDT": 0,
    }


def test_classifies_all_nine_summary_regimes_and_six_map_regimes(spark, landing):
    amplitudes = {"high_vol": 0.08, "mid_vol": 0.015, "low_vol": 0.0}
    rows, expected_map = [], {}
    for level, amplitude in amplitudes.items():
        trend = 0.07 if level == "low_vol" else 0.15
        for direction, total_return in {
            "uptrend": trend,
            "downtrend": -trend,
            "sideways": trend / 2,
        }.items():
            rows += make_daily_candles(
                make_zigzag_closes(amplitude, total_return),
                symbol=f"{level}_{direction}",
            )
            map_direction = (
                "up"
                if (level, direction) == ("mid_vol", "sideways")
                else direction.removesuffix("trend")
            )
            expected_map[f"{level}_{direction}"] = (
                f"{level.replace('mid', 'low')}_{map_direction}"
            )
    input_dir = landing.add("bronze_klines", rows)
    assert collect_map(
        volatility.regime_summary(spark, input_dir), "symbol", "regime"
    ) == {name: name for name in expected_map}
    assert (
        collect_map(volatility.regime_map(spark, input_dir), "symbol", "regime")
        == expected_map
    )


def test_classifies_all_breakout_setups(spark, landing):
    last_day_by_setup = {
        "near_high_high_vol": (199.5, 5.0),
        "near_high": (199.5, 1.0),
        "near_low": (100.2, 5.0),
        "mid_range": (150.0, 5.0),
    }
    rows = []
    for name, (close, candle_volume) in last_day_by_setup.items():
        rows += make_daily_candles([100.0, 200.0], symbol=name)
        rows.append(
            candle(2 * MINUTES_PER_DAY, close, symbol=name, volume=candle_volume)
        )
    setups_df = movers.breakout_candidates(spark, landing.add("bronze_klines", rows))
    assert collect_map(setups_df, "symbol", "setup") == {
        name: name for name in last_day_by_setup
    }


def test_detects_both_price_volume_divergence_types(spark, landing):
    hourly_bars = [(101.0, 10.0)] * 10 + [(100.0, 30.0), (110.0, 1.0)]
    rows = [
        candle(60 * hour, close, open_price=100.0, volume=candle_volume)
        for hour, (close, candle_volume) in enumerate(hourly_bars)
    ]
    divergences_df = volume.price_volume_divergence(
        spark, landing.add("bronze_klines", rows)
    )
    expected = {
        at_minute(600): "high_vol_low_move",
        at_minute(660): "high_move_low_vol",
    }
    assert collect_map(divergences_df, "hour_start", "divergence_type") == expected


def test_long_wick_scan_limit_is_deterministic(spark, landing):
    wick_candles = [
        candle(minute, 101.0, open_price=100.0, high_price=110.0, low_price=100.0)
        for minute in range(60)
    ]
    input_dir = landing.add(
        "bronze_klines", [*wick_candles, candle(60, high_price=500.0)]
    )
    assert values(anomalies.long_wick_scan(spark, input_dir), "open_time") == [
        at_minute(minute) for minute in range(50)
    ]


def test_histogram_assigns_boundary_values_to_upper_bin(spark, landing):
    rows = [
        candle(n, 100 + change, open_price=100.0)
        for n, change in enumerate([0, 0.2899, 0.29, 0.57, 1, 5, -7])
    ]
    rows += [
        candle(9, 1.0, open_price=0.0),
        candle(0, symbol="FLAT/USDT"),
        candle(10, 1e300, open_price=1e-3),
    ]
    bins = values(
        distributions.return_histogram(spark, landing.add("bronze_klines", rows)),
        "symbol",
        "bin_no",
    )
    assert bins == [
        *[("AAA/USDT", bin_no) for bin_no in (0, 28, 29, 57, 99)],
        ("FLAT/USDT", 0),
    ]


def test_correlation_uses_days_common_to_all_symbols(spark, landing):
    rows = make_daily_candles([1.0, 2.0, None, 3.0, 9.0, 4.0, 5.0, 7.0])
    rows += make_daily_candles(
        [8.0, 4.0, None, 8 / 3, None, 2.0, 8 / 5, 8 / 7], symbol="BBB/USDT"
    )
    input_dir = landing.add("bronze_klines", [*rows, candle(0, exchange="south")])
    matrix_df = correlation.return_correlation(spark, input_dir)
    assert values(
        matrix_df.where("symbol_a < symbol_b"), "day_count", "correlation"
    ) == [(4, pytest.approx(-1))]
    assert_matches_reference_sql(matrix_df, input_dir, "return_correlation")


def test_volume_share_counts_only_minutes_shared_with_another_exchange(spark, landing):
    minutes_by_exchange = {"north": (0, 1, 2), "south": (0,), "west": (1,)}
    rows = [
        candle(minute, exchange=exchange)
        for exchange, minutes in minutes_by_exchange.items()
        for minute in minutes
    ]
    comparison_df = exchanges.exchange_comparison(
        spark, landing.add("bronze_klines", rows)
    )
    assert collect_map(comparison_df, "exchange", "volume_share_pct") == {
        "north": 50,
        "south": 50,
        "west": 50,
    }


def test_usdt_rates_use_shortest_conversion_paths_in_both_directions(spark, landing):
    prices = {
        "A/USDT": 10.0,
        "USDT/B": 4.0,
        "C/A": 2.0,
        "C/B": 120.0,
        "A/B": 999.0,
        "C/D": 5.0,
        "X/Y": 3.0,
    }
    landing.add("markets", map(market, prices))
    input_dir = landing.add(
        "bronze_klines",
        [candle(0, price, symbol=symbol) for symbol, price in prices.items()],
    )
    assert values(
        rates.usdt_rates(spark, input_dir), "asset", "hops", "usdt_rate", "market_count"
    ) == [
        ("A", 1, 10.0, 1),
        ("B", 1, 0.25, 1),
        ("C", 2, 25.0, 2),
        ("D", 3, 5.0, 1),
        ("USDT", 0, 1.0, 0),
        ("X", None, None, 0),
        ("Y", None, None, 0),
    ]


def test_signals_require_minimum_history_and_positive_divisor(spark, landing):
    def make_series(symbol, volumes, price_ranges):
        return [
            candle(
                500 * n,
                symbol=symbol,
                volume=float(candle_volume),
                high_price=100.0 + price_range,
            )
            for n, (candle_volume, price_range) in enumerate(
                zip(volumes, price_ranges, strict=True)
            )
        ]

    rows = make_series("spike", [90, 110] * 5 + [130], [1] * 11)
    rows += make_series("spike too early", [100] + [90, 110] * 4 + [900], [1] * 10)
    rows += make_series("constant volume", [0.1] * 20 + [900], [1] * 21)
    rows += make_series("large", [1] * 6, [2] * 5 + [7])
    rows += make_series("large too early", [1] * 5, [2] * 4 + [70])
    rows += make_series("no range", [1] * 6, [0] * 5 + [7])
    rows += make_series("forgotten outlier", [1] * 62, [900] + [1] * 60 + [4])
    signals_df = signals.signal_history(spark, landing.add("bronze_klines", rows))
    assert values(signals_df, "symbol", "signal_type", "signal_value") == [
        ("forgotten outlier", "large_candle", 4.0),
        ("large", "large_candle", 3.5),
        ("spike", "volume_spike", 3.0),
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_handles_empty_input(spark, landing, name):
    fixed_row_counts = {"data_quality_run": 3, "dq_model_tests": 17}
    assert len(
        REPORTS[name].run(spark, landing.path).collect()
    ) == fixed_row_counts.get(name, 0)
