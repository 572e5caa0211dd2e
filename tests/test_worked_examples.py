"""Test reports, jobs and streams on small synthetic datasets against hand-calculated results.

For rules with a threshold or window, the inputs include rows on both sides of the boundary.
"""

import math
from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from chandlery.plans import gold
from chandlery.reports import REPORTS
from chandlery.streaming import consumer, monitors, trades
from tests.support import (
    MINUTES_PER_DAY,
    START_MS,
    Landing,
    at_minute,
    candle,
    make_daily_candles,
    make_dead_letter,
    market,
    make_page,
    record,
    make_snapshot,
    make_trade,
    values,
)

DAY = MINUTES_PER_DAY
A, B, C = "AAA/USDT", "BBB/USDT", "CCC/USDT"
MARCH_1 = date(2025, 3, 1)
MARCH_2 = date(2025, 3, 2)
MARCH_31 = date(2025, 3, 31)
# Annualized volatility of the two daily log returns 0 and ln 2.
PRICE_DOUBLING_VOLATILITY = round(math.log(2) / math.sqrt(2) * math.sqrt(365), 6)
JOBS = (
    consumer.stream_signals,
    gold.dim_exchange,
    gold.fact_candles,
    gold.mart_volume_profile,
    monitors.dead_letter_rates,
    trades.stream_activity_bursts,
    trades.stream_large_trades,
)
QUERIES: dict[str, Callable] = {
    name: report.compute for name, report in REPORTS.items()
} | {job.__name__: job for job in JOBS}


class Example(NamedTuple):
    inputs: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def make_ohlcv_candle(
    minute: float,
    open_: float,
    high: float,
    low: float,
    close: float,
    volume: float = 1,
    **overrides,
) -> dict:
    """Build a candle with quote volume set to one million times its volume."""
    prices = {"open_price": open_, "high_price": high, "low_price": low}
    return candle(
        minute,
        close,
        volume=volume,
        quote_asset_volume=volume * 1e6,
        **prices | overrides,
    )


def make_bronze_input(*rows: dict) -> dict:
    return {"bronze_klines": list(rows)}


def make_trades_per_minute(counts: dict[int, int], **overrides) -> list[dict]:
    """Build trades from a mapping of minute offset to trade count."""
    return [
        make_trade(f"{minute}-{n}", minute, **overrides)
        for minute, count in counts.items()
        for n in range(count)
    ]


# The 30-day window ends at the last candle and just excludes the first. One candle has a superseded version.
MONTHLY_INPUT = make_bronze_input(
    make_ohlcv_candle(-1, 9, 99, 9, 9, 50),
    make_ohlcv_candle(0, 10, 13, 9, 12, 1),
    make_ohlcv_candle(1, 70, 70, 70, 70, 70, ingested_at=at_minute(0)),
    make_ohlcv_candle(1, 12, 12, 6, 6, 2),
    make_ohlcv_candle(DAY, 0, 3, 0, 3, 5),
    make_ohlcv_candle(30 * DAY, 12, 12, 12, 12, 4),
    make_ohlcv_candle(0, 1, 1, 1, 1, 99, timeframe="1h"),
)
# Two exchanges over two days: the price doubles on "north" and stays flat on "south".
TWO_EXCHANGE_INPUT = make_bronze_input(
    *make_daily_candles([1.0, 2.0]),
    *make_daily_candles([4.0, 4.0], exchange="south", volume=3.0),
)
SPREAD_INPUT = make_bronze_input(
    *[candle(minute, 100.0) for minute in (0, 1, 2, 60)],
    *[
        candle(minute, close, exchange="south")
        for minute, close in {0: 103.0, 1: 101.0, 2: 0.0}.items()
    ],
    candle(1, 101.0, exchange="west"),
)
# A single outlier among n equal values has a z-score of sqrt(n): 3 does not exceed the threshold, but sqrt(10) does.
RANGE_INPUT = make_bronze_input(
    *[
        make_ohlcv_candle(minute, 5, 5, 5, 5, symbol=symbol)
        for symbol, n in {A: 10, B: 8, C: 10}.items()
        for minute in range(n)
    ],
    make_ohlcv_candle(-1, 5, 99, 5, 5),
    make_ohlcv_candle(7 * DAY, 5, 16, 5, 6),
    make_ohlcv_candle(7 * DAY, 5, 8, 5, 6, symbol=B),
    make_ohlcv_candle(6 * DAY - 1, 5, 16, 5, 6, symbol=C),
)
# Ten candles with a mean volume of 100, a volume standard deviation of 10 and a price range of 10.
BASELINE_UPDATES = [
    (minute, {"volume": 90.0 + minute % 2 * 20}) for minute in range(10)
]
SPIKE_OVERRIDES = {"volume": 131.0, "high": 135.0}
UPDATES_BY_SYMBOL = {
    A: [
        *BASELINE_UPDATES,
        (10, {**SPIKE_OVERRIDES, "is_closed": False}),
        (10, SPIKE_OVERRIDES),
        (10, {"volume": 1e6}),
        (-1, {"volume": 1e6}),
    ],
    B: [*BASELINE_UPDATES, (10, {"volume": 124.0, "high": 125.0})],
    C: [
        *BASELINE_UPDATES[:4],
        (4, {"high": 135.0}),
        *BASELINE_UPDATES[5:9],
        (9, {"volume": 1e6}),
    ],
}
UPDATES = [
    (minute, {"symbol": symbol, **overrides})
    for symbol, updates in UPDATES_BY_SYMBOL.items()
    for minute, overrides in updates
]
RECORDS = [
    record(index, minute, **overrides)
    for index, (minute, overrides) in enumerate(UPDATES)
]

EXAMPLES = {
    "stream_signals": Example(
        {"kline_records": RECORDS},
        "symbol open_time signal_type signal_value threshold description detected_at",
        [
            (
                A,
                at_minute(10),
                "large_candle",
                4,
                3,
                "Range=40.0000 ATR=10.0000 ratio=4.00x",
                at_minute(11),
            ),
            (
                A,
                at_minute(10),
                "volume_spike",
                3.1,
                2.5,
                "Volume z-score=3.10 vol=131",
                at_minute(11),
            ),
        ],
    ),
    "dash_signal_feed": Example(
        {
            "kline_records": [
                *RECORDS,
                *[
                    record(100 + n, n, exchange="expired", high=105.0 + n // 5 * 99)
                    for n in range(6)
                ],
                {**record(200, 0, published=7 * DAY + 11), "payload": None},
            ]
        },
        "place symbol signal_type signal_value",
        [(1, A, "large_candle", 4), (2, A, "volume_spike", 3.1)],
    ),
    "dash_live_prices": Example(
        {
            "kline_records": [
                *[record(n, n, symbol=f"{n:02}/USDT") for n in range(20)],
                *[
                    record(30 + n, minute, 90 + n, close=float(n), is_closed=n == 2)
                    for n, minute in enumerate([5, 5, 4])
                ],
            ]
        },
        "symbol close_price updated_at",
        [
            *[(f"{n:02}/USDT", 100, at_minute(n + 1)) for n in range(1, 20)],
            (A, 1, at_minute(91)),
        ],
    ),
    "stream_large_trades": Example(
        {
            "bronze_trades": [
                *[
                    make_trade(n, n, quantity=1.0 + n % 2 * 2, symbol=symbol)
                    for symbol in (A, B, C)
                    for n in range(10)
                ][:-1],
                make_trade(3, 3, delay=6.5, quantity=900.0),
                make_trade("unsound", 9.7, price=0.0, quantity=900.0),
                *[
                    make_trade("big", 10, quantity=quantity, symbol=symbol)
                    for symbol, quantity in {A: 4.6, B: 4.4, C: 900.0}.items()
                ],
                *[
                    make_trade(n, n, quantity=1.0 + n // 10, exchange="steady")
                    for n in range(11)
                ],
            ]
        },
        "exchange symbol trade_id trade_time quantity avg_quantity zscore",
        [("north", A, "big", at_minute(10), 4.6, 2, 2.6)],
    ),
    "stream_activity_bursts": Example(
        {
            "bronze_trades": [
                *make_trades_per_minute({0: 10, 60: 5}),
                *make_trades_per_minute({0: 99, 60: 5}, symbol=B),
                *make_trades_per_minute({0: 100, 60: 5}, symbol="RATIO/3"),
                *make_trades_per_minute({-1: 1, 0: 9, 60: 5}, symbol="PRIOR/9"),
                *make_trades_per_minute({1: 10, 60: 5}, symbol="TOO/NEW"),
                *make_trades_per_minute({0: 10, 60: 4}, symbol="ONE/LATE"),
                make_trade("late", 60, delay=11, symbol="ONE/LATE"),
            ]
        },
        "symbol minute_start trade_count prior_count rate_ratio",
        [(A, at_minute(60), 5, 10, 30), (B, at_minute(60), 5, 99, 300 / 99)],
    ),
    "trades_to_candles": Example(
        {
            "bronze_trades": [
                make_trade(9, 0, price=3.0, quantity=2.0),
                make_trade(10, 0, price=4.0, is_buyer_maker=1),
                make_trade(9, 0, delay=1, price=99.0),
                make_trade(2, 0.5, delay=999, price=2.0),
                make_trade(3, 0.7, price=0.0),
                make_trade(4, 1, price=5.0, is_buyer_maker=1),
            ]
        },
        "open_time open_price high_price low_price close_price volume quote_volume trade_count taker_buy_volume",
        [
            (at_minute(0), 4, 4, 2, 2, 4, 12, 3, 3),
            (at_minute(1), 5, 5, 5, 5, 1, 5, 1, 0),
        ],
    ),
    "dead_letter_rates": Example(
        {
            "dead_letters": [
                make_dead_letter(index, b"", ts_utc=f"2025-03-01T{time}")
                for index, time in enumerate(
                    ["00:59:59.5+00:00", "02:10:00+02:00", "01:00:00+00:00", "00:30:00"]
                )
            ]
        },
        "hour_start letter_count first_at last_at",
        [
            (at_minute(0), 2, at_minute(10), at_minute(60) - timedelta(seconds=0.5)),
            (at_minute(60), 1, at_minute(60), at_minute(60)),
        ],
    ),
    "fact_candles": Example(
        make_bronze_input(
            make_ohlcv_candle(0, 3, 5, 1, 4),
            make_ohlcv_candle(0, 2, 9, 9, 9),
            make_ohlcv_candle(1, 0, 1, 2, 0),
            make_ohlcv_candle(DAY, 3, 3, 1, 1, timeframe="1M"),
        ),
        "open_time price_change price_change_pct candle_range is_bullish partition_date",
        [
            (at_minute(0), 1, 33.3333, 4, 1, MARCH_1),
            (at_minute(1), 0, None, -1, 1, MARCH_1),
            (at_minute(DAY), -2, -66.6667, 2, 0, MARCH_2),
        ],
    ),
    "unusual_volume": Example(
        make_bronze_input(
            *MONTHLY_INPUT["bronze_klines"],
            *[candle(60 * n, volume=2.0 + 4 * n, symbol=B) for n in (0, 1)],
            candle(0, symbol=C),
        ),
        "symbol last_hour last_hour_vol avg_hourly_vol volume_zscore",
        [
            (A, at_minute(30 * DAY), 4, 4, 0),
            (B, at_minute(60), 6, 4, 1),
            (C, at_minute(0), 1, 1, None),
        ],
    ),
    "mart_volume_profile": Example(
        make_bronze_input(
            *[
                candle(60 * hour, volume=(n + 1.0) * (hour == n), symbol=symbol)
                for symbol, n in {A: 5, B: 3}.items()
                for hour in range(n + 1)
            ]
        ),
        "symbol total_volume avg_volume volume_zscore is_volume_spike",
        [
            *[(A, 0, 1, -(5**-0.5), 0)] * 5,
            (A, 6, 1, 5**0.5, 1),
            *[(B, 0, 1, -(3**-0.5), 0)] * 3,
            (B, 4, 1, 3**0.5, 0),
        ],
    ),
    "intraday_range_anomalies": Example(
        RANGE_INPUT,
        "symbol open_time candle_range range_zscore is_bullish",
        [(A, at_minute(7 * DAY), 11, 10**0.5, 1)],
    ),
    "anomaly_feed": Example(
        make_bronze_input(
            *RANGE_INPUT["bronze_klines"],
            *[
                candle(6 * DAY - 60 * n, volume=1.0 + (n == 0), symbol="V/X")
                for n in range(6)
            ],
        ),
        "symbol anomaly_type event_time score",
        [
            (A, "long_wick", at_minute(7 * DAY), 10),
            (A, "wide_range", at_minute(7 * DAY), 10**0.5),
            ("V/X", "unusual_volume", at_minute(6 * DAY), 5**0.5),
        ],
    ),
    "active_symbols": Example(
        make_bronze_input(
            *[
                make_ohlcv_candle(DAY - minutes_ago, n, 9, 0, 8, 2**n)
                for n, minutes_ago in enumerate([DAY + 1, DAY, 240, 61, 60, 0])
            ],
            make_ohlcv_candle(0, 0, 1, 0, 1, symbol=B),
            candle(-1, symbol=C),
        ),
        "symbol vol_1h qvol_1h move_pct_1h vol_4h move_pct_4h vol_24h qvol_24h move_pct_24h",
        [
            (A, 48, 48e6, 100, 60, 300, 62, 62e6, 700),
            (B, 0, 0, None, 0, None, 1, 1e6, None),
        ],
    ),
    "data_health": Example(
        make_bronze_input(
            candle(0),
            candle(0),
            candle(10),
            candle(5, timeframe="1h"),
            candle(5 - 1 / 60, timeframe="1M"),
        ),
        "timeframe total_candles seconds_since_last completeness_pct freshness_status",
        [
            ("1M", 1, 301, None, "STALE"),
            ("1h", 1, 300, 100 / 720, "OK"),
            ("1m", 2, 0, 200 / 43_200, "OK"),
        ],
    ),
    "daily_market_scan": Example(
        make_bronze_input(
            candle(0, 1.0), candle(DAY, 2.0, volume=3.0), candle(-30 * DAY, symbol=B)
        ),
        "symbol pct_change_24h quote_volume_24h volume_zscore vol_30d_pct atr_14d "
        "trend_30d_pct regime setup freshness_status",
        [
            (
                A,
                100,
                3,
                1,
                100 * PRICE_DOUBLING_VOLATILITY,
                0.5,
                100,
                "high_vol_uptrend",
                "near_high_high_vol",
                "OK",
            ),
            (B, None, None, None, None, 0, None, None, None, "STALE"),
        ],
    ),
    "signal_outcomes": Example(
        make_bronze_input(
            *[
                make_ohlcv_candle(n, 10, 11 + n // 5 * 9, 10, 10, symbol=symbol)
                for symbol in (A, B)
                for n in range(6)
            ],
            *[
                candle(minute, close)
                for minute, close in {30: 20.0, 65: 9.0, 66: 50.0}.items()
            ],
            candle(66, symbol=B),
        ),
        "symbol signal_type signal_count measured_count up_count avg_move_pct avg_abs_move_pct",
        [
            (A, "large_candle", 1, 1, 0, -10, 10),
            (B, "large_candle", 1, 0, 0, None, None),
        ],
    ),
    "symbol_resolution": Example(
        {
            "markets": [
                market("AT/USD", native_id="at_usd"),
                market("AT/USD:USD", native_id="AT_USD"),
            ],
            "ohlcv_pages": [
                make_page(n, 0, {}, raw_symbol=raw_symbol)
                for n, raw_symbol in enumerate(
                    ["AT/USD", "ATUSD", "ATUSD", "At_Usd", "atusd"]
                )
            ],
        },
        "raw_symbol symbol matched_by page_count",
        [
            ("AT/USD", "AT/USD", "listed", 1),
            ("ATUSD", "AT/USD", "suffix", 2),
            ("At_Usd", "AT/USD", "native_id", 1),
            ("atusd", "atusd", "unresolved", 1),
        ],
    ),
    "top_coins": Example(
        {
            "coin_snapshots": [
                make_snapshot(
                    n, id=f"c{n:03}", market_cap_rank=-(n // 2) if n > 1 else None
                )
                for n in range(101)
            ]
        },
        "place coin_id symbol",
        [
            (rank, f"c{n:03}", "AAA")
            for rank, n in enumerate([100, *[n ^ 1 for n in range(99, 1, -1)], 0], 1)
        ],
    ),
    "dim_exchange": Example(
        {
            "exchanges": [
                {
                    "exchange_id": exchange,
                    "exchange_name": name,
                    "country": country,
                    "updated_at": at_minute(minute),
                }
                for exchange, name, country, minute in [
                    ("north", "Z", "X", 0),
                    ("north", "B", None, 1),
                    ("north", "A", "Y", 1),
                    ("idle", "I", "X", 0),
                ]
            ],
            "markets": [
                market(A, is_active=True),
                market(B, is_active=None),
                market(A, exchange="unknown"),
            ],
        },
        "exchange_id exchange_name country market_count active_count",
        [("idle", "I", "X", 0, 0), ("north", "B", None, 2, 1)],
    ),
    "symbol_movers": Example(
        make_bronze_input(
            make_ohlcv_candle(-1, 1, 99, 0, 1),
            make_ohlcv_candle(0, 4, 5, 3, 5),
            make_ohlcv_candle(0, 8, 9, 2, 8, exchange="south"),
            make_ohlcv_candle(DAY, 5, 6, 5, 6, 2),
        ),
        "open_24h close_24h high_24h low_24h pct_change_24h quote_vol_m",
        [(4, 6, 9, 2, 50, 4)],
    ),
    "hourly_quote_volume": Example(
        make_bronze_input(
            *[
                make_ohlcv_candle(minute, 1, 1, 1, 1, minute)
                for minute in (29, 30, DAY + 30)
            ],
            make_ohlcv_candle(59, 1, 1, 1, 1, 5, exchange="south"),
        ),
        "hour_start quote_vol_m",
        [(at_minute(0), 35), (at_minute(DAY), DAY + 30)],
    ),
    "hourly_bars": Example(
        MONTHLY_INPUT,
        "hour_start open_price high_price low_price close_price volume quote_volume bar_color",
        [
            (at_minute(0), 10, 13, 6, 6, 3, 3e6, "red"),
            (at_minute(DAY), 0, 3, 0, 3, 5, 5e6, "green"),
            (at_minute(30 * DAY), *[12] * 4, 4, 4e6, "green"),
        ],
    ),
    "candle_statistics": Example(
        MONTHLY_INPUT,
        "total_candles avg_pct_change std_pct_change avg_range max_range pct_bullish avg_volume max_volume",
        [(4, -10, math.sqrt((30**2 + 40**2 + 10**2) / 3), 3.25, 6, 75, 3, 5)],
    ),
    "intraday_volume_profile": Example(
        MONTHLY_INPUT, "hour_of_day day_count avg_hourly_vol", [(0, 3, 4e6)]
    ),
    "rebased_performance": Example(
        MONTHLY_INPUT,
        "trade_date rebased",
        [(MARCH_1, 100), (MARCH_2, 50), (MARCH_31, 200)],
    ),
    "bull_bear_ratio": Example(
        MONTHLY_INPUT, "total_candles pct_bull pct_bear", [(4, 75, 25)]
    ),
    "volume_share": Example(
        make_bronze_input(
            *MONTHLY_INPUT["bronze_klines"],
            make_ohlcv_candle(0, 1, 1, 1, 1, 36, symbol=B),
            make_ohlcv_candle(0, 1, 1, 1, 1, 0, exchange="south"),
        ),
        "exchange symbol total_vol_m vol_share_pct",
        [("north", A, 12, 25), ("north", B, 36, 75), ("south", A, 0, None)],
    ),
    "daily_klines": Example(
        MONTHLY_INPUT,
        "day_open day_high day_low day_close day_volume day_quote_volume day_trade_count",
        [
            (0, 3, 0, 3, 5, 5e6, 1),
            (9, 99, 9, 9, 50, 50e6, 1),
            (10, 13, 6, 6, 3, 3e6, 2),
            (12, 12, 12, 12, 4, 4e6, 1),
        ],
    ),
    "asset_profile": Example(
        make_bronze_input(*MONTHLY_INPUT["bronze_klines"], candle(0, 7.0, symbol=B))
        | {
            "markets": [market(A, base_asset="aAa")],
            "coin_snapshots": [
                make_snapshot(n, id=f"c{n}", market_cap_rank=rank)
                for n, rank in enumerate([None, 8, 7, 7])
            ],
        },
        "symbol last_close high_30d low_30d quote_volume_30d base_asset coin_id market_cap_rank",
        [(A, 12, 13, 0, 12e6, "aAa", "c2", 7), (B, 7, 7, 7, 7, None, None, None)],
    ),
    "risk_return": Example(
        make_bronze_input(
            *[
                candle(minute, close, symbol=symbol)
                for symbol, start_minute in {A: 0, B: -1}.items()
                for minute, close in [(start_minute, 1.0), (30 * DAY, 2.0)]
            ],
            candle(-1, symbol=C),
        ),
        "symbol vol_30d_pct return_30d",
        [
            (A, 100 * PRICE_DOUBLING_VOLATILITY, 100),
            (B, 100 * PRICE_DOUBLING_VOLATILITY, 0),
        ],
    ),
    "dash_price_volume": Example(
        TWO_EXCHANGE_INPUT,
        "trade_date exchange_count avg_day_close total_day_volume",
        [(MARCH_1, 2, 2.5, 4), (MARCH_2, 2, 3, 4)],
    ),
    "dash_volatility": Example(
        TWO_EXCHANGE_INPUT,
        "trade_date avg_vol_7d avg_vol_30d",
        [
            (MARCH_1, None, None),
            (MARCH_2, PRICE_DOUBLING_VOLATILITY / 2, PRICE_DOUBLING_VOLATILITY / 2),
        ],
    ),
    "volatility_timeline": Example(
        TWO_EXCHANGE_INPUT,
        "trade_date vol_7d_pct vol_ratio atr_14d",
        [
            *[(MARCH_1, None, None, 0)] * 2,
            (MARCH_2, 0, None, 0),
            (MARCH_2, 100 * PRICE_DOUBLING_VOLATILITY, 1, 0.5),
        ],
    ),
    "dash_regime_table": Example(
        make_bronze_input(
            *make_daily_candles([None] * 58 + [1.0, 2.0]),
            *make_daily_candles([4.0] * 60, exchange="south"),
        ),
        "place exchange trade_date regime realized_vol_7d atr_14",
        [
            (
                1,
                "north",
                at_minute(59 * DAY),
                "trending_up",
                PRICE_DOUBLING_VOLATILITY,
                0.5,
            ),
            *[
                (
                    2 + days_ago,
                    "south",
                    at_minute((59 - days_ago) * DAY),
                    "ranging",
                    0,
                    0,
                )
                for days_ago in range(49)
            ],
        ],
    ),
    "market_overview": Example(
        make_bronze_input(
            *[
                make_ohlcv_candle(0, 10, 20, 0, close, symbol=symbol)
                for symbol, close in zip("ABCD", (9, 10, 12, 12))
            ],
            make_ohlcv_candle(0, 0, 1, 0, 1),
        ),
        "market_count rising_count falling_count median_move_pct best_symbol best_move_pct worst_symbol worst_move_pct",
        [(4, 2, 1, 10, "C", 20, "A", -10)],
    ),
    "dq_candle_rules": Example(
        make_bronze_input(
            make_ohlcv_candle(0, 2, 2, 2, 2, 0),
            make_ohlcv_candle(0, 0, 0, 0, 0, ingested_at=at_minute(0)),
            make_ohlcv_candle(1, 2, 2, 1, 3),
            make_ohlcv_candle(2, 2, 3, 2, 1, -1),
            make_ohlcv_candle(3, 1, 1, 0, 1),
            candle(4.5),
            candle(5, close_time=START_MS + 5 * 60_000),
        ),
        "open_time rule_name",
        [
            (at_minute(1), "high_too_low"),
            (at_minute(2), "low_too_high"),
            (at_minute(2), "negative_volume"),
            (at_minute(3), "price_not_positive"),
            (at_minute(4.5), "off_minute"),
            (at_minute(5), "close_not_after_open"),
        ],
    ),
    "dq_duplicate_versions": Example(
        make_bronze_input(
            candle(0),
            candle(0, ingested_at=at_minute(9), trade_count=5),
            candle(1),
            candle(1),
            candle(1, volume=2.0),
            candle(2),
        ),
        "open_time row_count variant_count is_conflict first_ingested_at last_ingested_at",
        [
            (at_minute(0), 2, 1, False, at_minute(1), at_minute(9)),
            (at_minute(1), 3, 2, True, at_minute(2), at_minute(2)),
        ],
    ),
    "dq_relationships": Example(
        make_bronze_input(
            candle(0),
            *[candle(minute, symbol=B) for minute in (0, 0, 1)],
            candle(0, exchange="south"),
        )
        | {
            "markets": [market(A, is_active=False), market(B)],
            "exchanges": [
                {
                    "exchange_id": "north",
                    "exchange_name": "North",
                    "updated_at": at_minute(0),
                }
            ],
            "coin_snapshots": [
                make_snapshot(1),
                make_snapshot(2, symbol="bbb", name=None),
            ],
        },
        "exchange symbol problem candle_count",
        [
            ("north", B, "unknown_coin", 2),
            ("south", A, "unknown_exchange", 1),
            ("south", A, "unlisted_market", 1),
        ],
    ),
    "resample_candles": Example(
        make_bronze_input(
            make_ohlcv_candle(2, 1, 4, 1, 2),
            make_ohlcv_candle(3, 2, 3, 0, 3),
            make_ohlcv_candle(0, 9, 9, 9, 9, timeframe="5m"),
        ),
        "minute_count open_time open_price high_price low_price close_price volume",
        [
            (1, at_minute(0), 1, 4, 1, 2, 1),
            (1, at_minute(3), 2, 3, 0, 3, 1),
            *[(2, at_minute(0), 1, 4, 0, 3, 2)] * 10,
        ],
    ),
    "exchange_spread_snapshot": Example(
        SPREAD_INPUT,
        "open_time exchange_count low_exchange high_exchange spread spread_pct",
        [(at_minute(1), 3, "north", "south", 1, 1)],
    ),
    "exchange_spread_history": Example(
        SPREAD_INPUT,
        "hour_start shared_minutes max_exchanges avg_spread_pct max_spread_pct",
        [(at_minute(0), 2, 3, 2, 3)],
    ),
}


@pytest.mark.concurrent
@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    inputs, columns, rows = EXAMPLES[name]
    landing = Landing(tmp_path / name)
    for table in inputs:
        landing.add(table, inputs[table])
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, int | float) else value
            for value in row
        )
        for row in rows
    ]
    assert values(QUERIES[name](spark, landing.path), *columns.split()) == expected
