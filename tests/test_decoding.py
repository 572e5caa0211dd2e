"""Tests for decoding messages, records and listings. All inputs, including the corrupted ones, are synthetic."""

import json
import math
import random
import re
from functools import reduce

import pytest
from pyspark.sql import functions as F

from chandlery.sources.coins import decode_listings
from chandlery.sources.messages import decode_messages
from chandlery.sources.records import (
    RECORD_FIELDS,
    decode_records,
    record_key,
    record_payload,
)
from chandlery.sources.topics import from_kafka, to_kafka
from tests.support import START, START_MS, payload, collect_dicts

NOT_JSON = "json_decode_error"
INVALID = "schema_validation_error"
SKIPPED = "skipped"


def make_message(event="kline", without=None, **overrides) -> str:
    prices = {
        "o": "20.5",
        "h": "21",
        "l": "19.25",
        "c": "20.75",
        "v": "3.5",
        "q": "71.1",
    }
    case_variant_fields = {"L": 77, "V": "1.0", "Q": "2.0"}
    kline = (
        {"s": "aaausdt", "i": "1m", "t": 60_000, "T": 119_999, "n": 12, "x": True}
        | prices
        | case_variant_fields
        | overrides
    )
    kline.pop(without, None)
    return json.dumps(
        {"stream": "aaausdt@kline_1m", "data": {"e": event, "E": 120_005, "k": kline}}
    )


MESSAGE_CASES = {
    "closed": (make_message(), None),
    "open": (make_message(x=False), None),
    "bare numbers": (make_message(o=20.5, v=3), None),
    "quoted integers": (make_message(t="60000", n="12"), None),
    "exponent": (make_message(v="1e-3"), None),
    "line breaks": (json.dumps(json.loads(make_message()), indent=2) + "\n", None),
    "other event": (make_message(event="trade"), SKIPPED),
    "upper-case event": (make_message(event="KLINE"), SKIPPED),
    "empty object": ("{}", SKIPPED),
    "list": (f"[{make_message()}]", SKIPPED),
    "null": ("null", SKIPPED),
    "data is text": ('{"data": "kline"}', SKIPPED),
    "no candle": ('{"data": {"e": "kline", "E": 1}}', INVALID),
    "candle is a list": (
        '{"data": {"k": [1, {"a": 2}], "e": "kline", "E": 1}}',
        INVALID,
    ),
    "missing volume": (make_message(without="v"), INVALID),
    "null price": (make_message(c=None), INVALID),
    "word for a price": (make_message(o="n/a"), INVALID),
    "timeframe for a price": (make_message(o="1d"), INVALID),
    "not a number": (make_message(o="NaN"), INVALID),
    "overflowing price": (make_message(o="1e999"), INVALID),
    "fractional count": (make_message(n=3.5), INVALID),
    "overflowing count": (make_message(n=2**31), INVALID),
    "quoted boolean": (make_message(x="true"), INVALID),
    "numeric symbol": (make_message(s=12), INVALID),
    "empty": ("", NOT_JSON),
    "cut off": (make_message()[:-1], NOT_JSON),
    "extra brace": (make_message() + "}", NOT_JSON),
    "two values": (make_message() + make_message(), NOT_JSON),
    "further field": (make_message() + ', "more": 1', NOT_JSON),
    "single quotes": ("{'data': 1}", NOT_JSON),
    "bad syntax in a field": ('{"data": {"e": [tru], "E": 1}}', NOT_JSON),
}

RECORD_CASES = {
    "plain": (payload(0), True),
    "whole numbers": (payload(0, open=100, volume=0), True),
    "further fields": (payload(0, note={"open": "x"}), True),
    "null": (None, False),
    "list": (f"[{payload(0)}]", False),
    "trailing text": (payload(0) + " x", False),
    "quoted price": (payload(0, close="100.0"), False),
    "quoted infinity": (payload(0, close="Infinity"), False),
    "bare infinity": (payload(0, close=float("inf")), False),
    "fractional time": (payload(0, open_time=1.5), False),
    "time beyond the calendar": (payload(0, open_time=2**62), True),
    "count beyond 32 bits": (payload(0, trade_count=2**31), False),
    "numeric flag": (payload(0, is_closed=1), False),
    "numeric exchange": (payload(0, exchange=7), False),
    "null symbol": (payload(0, symbol=None), False),
}


def decode_cases(spark, cases, column, decode):
    df = spark.createDataFrame(
        [(name, text) for name, (text, _) in cases.items()],
        f"name string, {column} string",
    )
    return {row["name"]: row for row in collect_dicts(decode(df))}


@pytest.fixture(scope="module")
def messages(spark):
    return decode_cases(spark, MESSAGE_CASES, "body", decode_messages)


@pytest.fixture(scope="module")
def records(spark):
    return decode_cases(spark, RECORD_CASES, "payload", decode_records)


@pytest.mark.parametrize("case", MESSAGE_CASES)
def test_message_is_published_skipped_or_rejected(messages, case):
    assert (messages[case]["reason"] if case in messages else SKIPPED) == MESSAGE_CASES[
        case
    ][1]


def reference_outcome(body: str) -> str | None:
    """Return the expected decoding outcome (None if valid), using the standard library's JSON parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    def get_field(value, *path):
        return reduce(
            lambda parent, name: parent.get(name) if isinstance(parent, dict) else None,
            path,
            value,
        )

    def is_integer(value, bits=64):
        return (
            type(value) in (int, str)
            and re.fullmatch(r"[+-]?\d+", str(value))
            and abs(int(value)) < 2 ** (bits - 1)
        )

    def is_number(value):
        numeric_match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", str(value)
        )
        return (
            type(value) in (int, float, str)
            and numeric_match
            and math.isfinite(float(value))
        )

    try:
        data = get_field(json.loads(body, parse_constant=reject_constant), "data")
    except ValueError:
        return NOT_JSON
    if get_field(data, "e") != "kline":
        return SKIPPED
    checks = [
        is_integer(get_field(data, "E")),
        is_integer(get_field(data, "k", "n"), bits=32),
    ]
    checks += [is_integer(get_field(data, "k", name)) for name in "tT"]
    checks += [is_number(get_field(data, "k", name)) for name in "ohlcvq"]
    checks += [
        type(get_field(data, "k", name)) is field_type
        for name, field_type in {"s": str, "i": str, "x": bool}.items()
    ]
    return None if all(checks) else INVALID


def test_fuzzed_message_outcomes_match_python_reference(spark):
    rng = random.Random(11)
    fuzz_tokens = [*'{}[]",:\\ \n0.-e', "", "null", "true", "[]", '{"a":1}', "NaN", "é"]

    def make_fuzzed_message() -> str:
        body = make_message(
            **{
                rng.choice("sitTnxo"): rng.choice(
                    [7, "7", 0.5, True, [{"o": 1}], {"x": []}]
                )
            }
        )
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(body) + 1)
            body = (
                body[:position]
                + rng.choice(fuzz_tokens)
                + body[position + rng.choice([0, 1, 1, 5]) :]
            )
        return body

    cases = {
        body: (body, reference_outcome(body))
        for body in (make_fuzzed_message() for _ in range(20_000))
    }
    decoded = decode_cases(
        spark, cases, "body", lambda df: decode_messages(df).select("name", "reason")
    )
    outcomes = {
        body: decoded[body]["reason"] if body in decoded else SKIPPED for body in cases
    }
    assert set(outcomes.values()) == {None, SKIPPED, INVALID, NOT_JSON}
    assert [
        (body, outcomes[body], expected)
        for body, expected in cases.values()
        if outcomes[body] != expected
    ] == []


def test_message_field_names_are_case_sensitive(messages):
    expected = {
        "symbol": "AAA/USDT",
        "open_time": 60_000,
        "close_time": 119_999,
        "ts": 120_005,
        "low_price": 19.25,
    }
    expected |= {
        "volume": 3.5,
        "quote_volume": 71.1,
        "trade_count": 12,
        "is_closed": True,
    }
    assert {name: messages["closed"][name] for name in expected} == expected
    assert messages["open"]["is_closed"] is False


def test_validation_error_includes_field_path(messages):
    assert "data.k.v" in messages["missing volume"]["problem"]


@pytest.mark.parametrize("case", RECORD_CASES)
def test_record_validation_enforces_field_types(records, case):
    assert (records[case]["problem"] is None) == RECORD_CASES[case][1]


def test_record_round_trip_is_lossless(spark):
    original = payload(
        0,
        symbol='星"\\/USDT',
        close=0.1 + 0.2,
        volume=1e-300,
        quote_volume=1.2345678901234567e21,
    )
    decoded_df = decode_records(spark.createDataFrame([(original,)], "payload string"))
    key, encoded = decoded_df.select(record_key(), record_payload()).first()
    assert key == 'north:星"\\/USDT:1m'
    assert json.loads(encoded) == json.loads(original)
    assert list(json.loads(encoded)) == [field.path for field in RECORD_FIELDS]


def test_non_integer_market_cap_rank_decodes_to_null(spark):
    ranks = {"7": 7, "null": None, '"7"': None, "7.5": None, "true": None}
    listing = (
        '{"id": "a", "symbol": "øa", "name": " A\\u00e9 ", "market_cap_rank": RANK}'
    )
    cases = {
        text: (listing.replace("RANK", text), rank) for text, rank in ranks.items()
    }
    listings = decode_cases(spark, cases, "payload", decode_listings)
    assert {text: row["market_cap_rank"] for text, row in listings.items()} == ranks
    assert {
        (row["problem"], row["symbol"], row["coin_name"]) for row in listings.values()
    } == {(None, "ØA", " Aé ")}


def test_kafka_round_trip_preserves_record_order_and_content(spark):
    source_df = spark.createDataFrame(
        [
            (record_id, "north:AAA/USDT:1m", payload(record_id))
            for record_id in (2, 0, 1)
        ],
        "record_id long, record_key string, payload string",
    )
    kafka_df = to_kafka(source_df).select(
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.monotonically_increasing_id().alias("offset"),
        F.timestamp_millis(F.lit(START_MS)).alias("timestamp"),
    )
    received = from_kafka(kafka_df).collect()
    assert [row.payload for row in received] == [payload(0), payload(1), payload(2)]
    assert {(row.record_key, row.published_at) for row in received} == {
        ("north:AAA/USDT:1m", START)
    }
