import base64
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from chandlery.functions import encodings, numbers, symbols, times


def evaluate_function(spark, function, sql_type, inputs):
    """Apply a column function and return a dict mapping each input to its result."""
    df = spark.createDataFrame([(value,) for value in inputs], f"value {sql_type}")
    return dict(df.select("value", function("value")).collect())


def test_from_socket_symbol_inserts_slash_before_known_quote_asset(spark):
    expected = {
        "AAAUSDT": "AAA/USDT",
        "aaausdt": "AAA/USDT",
        "ETHBTC": "ETH/BTC",
        "AAABNB": "AAA/BNB",
        "BTCBUSD": "BTC/BUSD",
        "USDTUSDC": "USDT/USDC",
        "AAAXYZ": "AAAXYZ",
        "USDT": "USDT",
        "AAAUSDT\n": "AAAUSDT\n",
        "": "",
    }
    assert (
        evaluate_function(spark, symbols.from_socket_symbol, "string", expected)
        == expected
    )


def test_epoch_conversions_ignore_session_timezone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 123_000)
    timestamps = {
        times.datetime_to_ms(ts): ts
        for ts in (dst_gap_time, datetime(1969, 12, 31, 23, 59))
    }
    assert (
        evaluate_function(spark, times.timestamp_of, "bigint", timestamps) == timestamps
    )
    assert list(
        evaluate_function(spark, times.date_of, "bigint", timestamps).values()
    ) == [date(2025, 3, 9), date(1969, 12, 31)]
    round_tripped = evaluate_function(
        spark,
        lambda ms: times.epoch_ms_ceiling(times.timestamp_of(ms)),
        "bigint",
        timestamps,
    )
    assert all(ms == result_ms for ms, result_ms in round_tripped.items())


def test_epoch_ms_ceiling_rounds_up_fractional_milliseconds(spark):
    timestamp = datetime(1970, 1, 1, 0, 0, 1, 1)
    assert evaluate_function(
        spark, times.epoch_ms_ceiling, "timestamp_ntz", [timestamp]
    ) == {timestamp: 1_001}


def test_datetime_to_ms_applies_timezone_offset():
    assert (
        times.datetime_to_ms(
            datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
        )
        == 0
    )


def test_unknown_timeframes_default_to_one_minute(spark):
    expected = {
        "1m": 60_000,
        "8h": 28_800_000,
        "1d": 86_400_000,
        "1M": 60_000,
        "1w": 60_000,
    }
    assert (
        evaluate_function(spark, times.timeframe_length, "string", expected) == expected
    )


def test_parse_iso_requires_valid_timestamp_with_offset(spark):
    expected = {
        "2025-03-01T10:00:00+00:00": datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00.000123Z": datetime(2025, 3, 1, 10, 0, 0, 123),
        "2025-03-01T01:00:00+02:00": datetime(2025, 2, 28, 23),
        "2025-03-01T10:00:00": None,
        "2025-02-30T10:00:00+00:00": None,
        "yesterday": None,
    }
    assert evaluate_function(spark, times.parse_iso, "string", expected) == expected


def test_iso_timestamp_round_trips(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 1, 0, 0, 0, 120)]
    round_tripped = evaluate_function(
        spark,
        lambda value: times.parse_iso(times.format_iso(value)),
        "timestamp_ntz",
        timestamps,
    )
    assert list(round_tripped.values()) == timestamps


def test_base64_has_no_line_breaks_and_round_trips(spark):
    texts = ["", "a", "星环 ünï" * 500]
    expected = {text: base64.b64encode(text.encode()).decode() for text in texts}
    assert evaluate_function(spark, encodings.to_base64, "string", texts) == expected
    round_tripped = evaluate_function(
        spark,
        lambda text: encodings.text_from_base64(encodings.to_base64(text)),
        "string",
        texts,
    )
    assert list(round_tripped.values()) == texts


def test_malformed_base64_decodes_to_null(spark):
    # Synthetic cases: truncated input, wrong alphabet, a line break, mid-string padding, and invalid UTF-8.
    malformed = [
        "YWJjZ",
        "YW-_",
        "YWJj\nYWJ",
        "YQ==YQ==",
        base64.b64encode(b"\xff\xfe").decode(),
    ]
    assert set(
        evaluate_function(
            spark, encodings.text_from_base64, "string", malformed
        ).values()
    ) == {None}


def test_constant_series_has_zero_stddev_across_partitions(spark):
    constant_df = spark.range(0, 1_000, numPartitions=7).select(
        F.lit(0.1).alias("value")
    )
    stddev = numbers.population_stddev("value")
    assert tuple(
        constant_df.agg(
            stddev, numbers.zscore(F.max("value"), F.avg("value"), stddev)
        ).first()
    ) == (0.0, None)


def test_undefined_returns_for_non_positive_prices_are_null(spark):
    prices = spark.createDataFrame(
        [(0.0, 5.0), (5.0, 0.0), (-1.0, -2.0)], "before double, after double"
    )
    results = prices.select(
        numbers.pct_change("before", "after"), numbers.log_return("before", "after")
    )
    assert [tuple(row) for row in results.collect()] == [
        (None, None),
        (-100.0, None),
        (100.0, None),
    ]
