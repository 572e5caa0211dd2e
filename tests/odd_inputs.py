"""Synthetic edge-case data for the landing directory: ties, duplicates, zero and negative prices, timestamps not
aligned to the minute, unusual strings, and rows shuffled across files."""

import json
import random
from datetime import timedelta

from tests.support import (
    MINUTES_PER_DAY,
    Landing,
    at_minute,
    candle,
    make_dead_letter,
    market,
    make_page,
    payload,
    record,
    make_snapshot,
    make_trade,
)

EXCHANGES = ("north", "North", "süd ")
LISTED = ("AAA/USDT", "AAA/USDT:USDT", "B/AAA", "USDT/星", "AT/USD", "A/TUSD", "x/y")
SYMBOLS = (*LISTED, "AAA-USDT", "", "😀", "￮")
TIMEFRAMES = ("1m",) * 12 + ("1M", "1h", "8h", "")
# Use a few values that are exactly representable as floats, so ties are common and sums are order-independent.
PRICES = (0.0, -1.0, *[64 + step / 4 for step in range(8)] * 3, 512.0)
AMOUNTS = (0.0, -2.0, 1.0, 1.0, 1.0, 1.5, 2.25, 3.0, 3.0, 4.75, 97.0)


def populate_landing(landing: Landing, seed: int) -> str:
    """Write randomized rows for every input table and return the landing directory path."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_market(symbols=SYMBOLS) -> dict:
        return {"exchange": choice(EXCHANGES), "symbol": choice(symbols)}

    def random_minute(days: int) -> float:
        day = choice([rng.randrange(days), days - 1, days - 2])
        return (
            day * MINUTES_PER_DAY
            + choice([0, 1, 2, 59, 60, 61, 700, 1_438, 1_439])
            + choice([0, 0, 0, 0, 0.505])
        )

    def random_update() -> dict:
        ohlcv = {name: choice(PRICES) for name in ("open", "high", "low", "close")} | {
            "volume": choice(AMOUNTS)
        }
        metadata = {
            "interval": choice(TIMEFRAMES),
            "is_closed": choice([True] * 6 + [False, None, "true"]),
        }
        return random_market(SYMBOLS[:2]) | ohlcv | metadata

    def random_candle() -> dict:
        prices = {
            f"{name}_price": choice(PRICES) for name in ("open", "high", "low", "close")
        }
        volumes = {
            "volume": choice(AMOUNTS),
            "quote_asset_volume": choice(AMOUNTS),
            "trade_count": choice([0, 2**31 - 1]),
        }
        metadata = {
            "ingested_at": at_minute(choice([98, 99, 100]) * MINUTES_PER_DAY),
            "source_file": choice([None, "", "f"]),
        }
        return candle(
            random_minute(100),
            timeframe=choice(TIMEFRAMES),
            **random_market(),
            **prices,
            **volumes,
            **metadata,
        )

    def random_page(page_id: int) -> dict:
        run_at = at_minute(choice([98, 99, 100]) * MINUTES_PER_DAY) + timedelta(
            microseconds=choice([0, 0, 1])
        )
        request_fields = {
            "exchange": choice(EXCHANGES),
            "timeframe": choice(TIMEFRAMES),
            "run_at": run_at,
        }
        raw_symbol = choice(("AAA/USDT", "AAAUSDT", "aaa_usdt", "ATUSD", "USDT", ""))
        closes = {
            random_minute(100): choice((*PRICES, None))
            for _ in range(rng.randrange(30))
        }
        error_fields = choice(
            [{}] * 20 + [{"candles": None}, {"candles": [None]}, {"error_text": ""}]
        )
        return make_page(
            page_id, 0, closes, raw_symbol=raw_symbol, **request_fields, **error_fields
        )

    def random_snapshot(snapshot_id: int) -> dict:
        coin = {
            "id": choice([*"abcdefg", "", 7]),
            "symbol": choice(["aaa", "AAA", "b", "x", "é", None]),
        }
        rank = choice([1, 1, -3, 30, None, "2"])
        snapshot = make_snapshot(
            snapshot_id,
            choice([0, 1, 40]),
            choice([1, 40]),
            market_cap_rank=rank,
            **coin,
        )
        return snapshot | {"provider": choice(["gauge", "Gauge", "a b"])}

    def random_message(message_id: int) -> dict:
        numeric_fields = {
            name: choice([*map(str, PRICES), *PRICES, "", None]) for name in "ohlcvq"
        }
        update = {
            "s": choice(["aaausdt", "USDT", "星btc"]),
            "i": "1m",
            "t": choice([0, "60000", -5]),
            "T": 1,
            "n": 2,
        }
        body = json.dumps(
            {
                "data": {
                    "e": "kline",
                    "E": 5,
                    "k": update | numeric_fields | {"x": choice([True, False])},
                }
            }
        )
        body = body[: choice([None] * 9 + [rng.randrange(len(body))])]
        return {
            "message_id": message_id,
            "exchange": choice(EXCHANGES),
            "received_at": at_minute(choice([0, 1.5])),
            "body": body,
        }

    trades = [
        make_trade(
            rng.randrange(900),
            minute,
            choice([0, 0, 0, 1, 10, 11, -30]),
            **random_market(SYMBOLS[:1]),
        )
        | {
            "price": choice(PRICES),
            "quantity": choice(AMOUNTS),
            "is_buyer_maker": choice([0, 1]),
        }
        for minute in [
            choice([rng.randrange(400) / 2, choice([30, 61, 62, 150])])
            for _ in range(1_200)
        ]
    ]
    rows_by_table = {
        "bronze_klines": [random_candle() for _ in range(6_000)] * 2,
        "ohlcv_pages": [random_page(page_id) for page_id in range(-5, 150)],
        "ws_messages": [random_message(message_id) for message_id in range(-5, 200)],
        "kline_records": [
            record(
                n,
                n // 12 - choice([0, 0, 0, 1, 50]),
                published=choice([n, n * 9, n // 2 * 5]),
                **random_update(),
            )
            for n in range(-5, 1_500)
        ],
        "dead_letters": [
            make_dead_letter(n, payload(random_minute(100), **random_update()).encode())
            for n in range(-5, 200)
        ],
        "bronze_trades": list(
            {
                (t["exchange"], t["trade_id"], t["ingested_at"]): t for t in trades
            }.values()
        )
        * 2,
        "coin_snapshots": [
            random_snapshot(snapshot_id) for snapshot_id in range(-5, 150)
        ],
        "markets": [
            market(
                symbol,
                exchange=exchange,
                native_id=choice([None, "AAA_USDT"]),
                is_active=choice([True, False, None]),
            )
            for exchange in EXCHANGES[1:]
            for symbol in LISTED
        ],
        "exchanges": [
            {
                "exchange_id": name,
                "exchange_name": choice("aB"),
                "country": choice([None, "X"]),
                "updated_at": at_minute(minute),
            }
            for name in ("north", "North", "idle")
            for minute in (0, 1, 1, 1)
        ],
    }
    for name, rows in rows_by_table.items():
        rng.shuffle(rows)
        for file_index in range(3):
            landing.add(name, rows[file_index::3])
    return landing.path
