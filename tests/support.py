"""Factories for synthetic input rows and helpers for comparing test results."""

import base64
import json
import math
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chandlery.definitions import get_definition
from chandlery.functions.times import DAY, MINUTE, datetime_to_ms
from chandlery.sources.landing import SCHEMAS

START = datetime(2025, 3, 1)
START_MS = datetime_to_ms(START)
MINUTES_PER_DAY = DAY // MINUTE


class Landing:
    """A landing directory initialized with an empty Parquet dataset for every input table."""

    def __init__(self, root_dir: Path):
        self.path = str(root_dir)
        for table_name in SCHEMAS:
            (root_dir / f"{table_name}.parquet").mkdir(parents=True)
            self.add(table_name, [])

    def add(self, table_name: str, rows: list[dict]) -> str:
        """Append `rows` to `table_name` as a new Parquet file and return the landing directory path."""
        table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
        # Write to a temporary path and rename atomically so a running stream never reads a partial file.
        pq.write_table(
            table, temp_path := Path(self.path, f"{uuid.uuid4().hex}.parquet")
        )
        temp_path.rename(Path(self.path, f"{table_name}.parquet", temp_path.name))
        return self.path


def at_minute(minute: float) -> datetime:
    """Return the timestamp `minute` minutes after `START`."""
    return START + timedelta(minutes=minute)


def candle(minute: float, close: float = 100.0, **changes) -> dict:
    """Build a bronze one-minute candle with all OHLC prices equal to `close`; `changes` override fields."""
    open_time = START_MS + round(minute * MINUTE)
    return {
        "ingested_at": at_minute(minute + 1),
        "exchange": "north",
        "symbol": "AAA/USDT",
        "timeframe": "1m",
        "open_time": open_time,
        "close_time": open_time + MINUTE - 1,
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), close
        ),
        "volume": 1.0,
        "quote_asset_volume": close,
        "trade_count": 1,
        **changes,
    }


def make_daily_candles(closes: list[float | None], **changes) -> list[dict]:
    """Build one candle per day from `closes`, skipping days whose close is None."""
    return [
        candle(day * MINUTES_PER_DAY, close, **changes)
        for day, close in enumerate(closes)
        if close is not None
    ]


def make_page(
    page_id: int, run_minute: float, closes: dict[float, float | None], **changes
) -> dict:
    """Build an OHLCV history page of flat candles from a mapping of minute to close price."""
    fields = (
        "open_time",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    )
    return {
        "page_id": page_id,
        "exchange": "north",
        "raw_symbol": "AAA/USDT",
        "timeframe": "1m",
        "run_at": at_minute(run_minute),
        "since_ms": START_MS,
        "candles": [
            {name: candle(minute, close)[name] for name in fields}
            for minute, close in closes.items()
        ],
        **changes,
    }


def market(symbol: str, **changes) -> dict:
    """Build a market listing row, parsing the base and quote assets from `symbol`."""
    base, quote = symbol.split(":")[0].split("/")
    return {
        "exchange": "north",
        "symbol": symbol,
        "base_asset": base,
        "quote_asset": quote,
        **changes,
    }


def make_snapshot(
    snapshot_id: int, day: int = 0, loaded_day: int | None = None, **changes
) -> dict:
    """Build a provider snapshot row for one coin; `changes` override payload fields."""
    return {
        "snapshot_id": snapshot_id,
        "provider": "gauge",
        "snapshot_date": at_minute(day * MINUTES_PER_DAY).date(),
        "ingested_at": at_minute(
            (day if loaded_day is None else loaded_day) * MINUTES_PER_DAY
        ),
        "payload": json.dumps(
            {
                "id": "aaa-coin",
                "symbol": "aaa",
                "name": "Aaa",
                "market_cap_rank": 1,
                **changes,
            }
        ),
    }


def payload(minute: float, **changes) -> str:
    """Build the kline topic's JSON payload for a closed one-minute candle."""
    open_time = START_MS + round(minute * MINUTE)
    timestamps = {
        "open_time": open_time,
        "close_time": open_time + MINUTE - 1,
        "ts": open_time + MINUTE,
    }
    prices = {"open": 100.0, "high": 105.0, "low": 95.0, "close": 100.0}
    volumes = {"volume": 100.0, "quote_volume": 10_000.0, "trade_count": 7}
    series_key = {"exchange": "north", "symbol": "AAA/USDT", "interval": "1m"}
    return json.dumps(
        {**series_key, **timestamps, **prices, **volumes, "is_closed": True, **changes}
    )


def record(
    record_id: int, minute: float, published: float | None = None, **changes
) -> dict:
    """Build a kline topic record; `changes` override payload fields."""
    published_at = at_minute(minute + 1 if published is None else published)
    return {
        "record_id": record_id,
        "published_at": published_at,
        "payload": payload(minute, **changes),
    }


def make_dead_letter(letter_id: int, raw_payload: bytes, **changes) -> dict:
    """Build a dead-letter record for a failed write."""
    return {
        "letter_id": letter_id,
        "reason": "flush_failed_exhausted",
        "raw_b64": base64.b64encode(raw_payload).decode(),
        "topic": "klines.raw",
        "ts_utc": "2025-03-01T01:00:00+00:00",
        **changes,
    }


def make_trade(trade_id: int | str, minute: float, delay: float = 0, **changes) -> dict:
    """Build a trade row ingested `delay` minutes after its event time."""
    return {
        "ingested_at": at_minute(minute + delay),
        "exchange": "north",
        "symbol": "AAA/USDT",
        "trade_id": str(trade_id),
        "price": 100.0,
        "quantity": 1.0,
        "trade_time": START_MS + round(minute * MINUTE),
        "is_buyer_maker": 0,
        **changes,
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_map(df: DataFrame, key_column: str, value_column: str) -> dict:
    return dict(values(df, key_column, value_column))


def query_duckdb(data_dir: str, query: str) -> list[dict]:
    """Run a SQL query in DuckDB against the tables in a landing directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def row_key(row: dict) -> tuple:
        return _sort_key(
            [value for name, value in row.items() if name not in float_columns]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_reference_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that `df` matches the DuckDB result of the reference SQL query `query_name`."""
    assert_same_rows(
        collect_dicts(df), query_duckdb(data_dir, get_definition(query_name))
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row) -> tuple:
    return tuple((value is None, value) for value in row)
