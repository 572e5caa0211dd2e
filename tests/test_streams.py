"""Tests that streaming output matches the reference SQL regardless of micro-batch boundaries or crashes."""

import logging
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chandlery import Lake, Scope
from chandlery.dashboards.live import dash_live_prices, dash_signal_feed
from chandlery.plans.gold import build_gold
from chandlery.plans.replay import dead_letter_replay
from chandlery.plans.silver import rebuild_silver
from chandlery.plans.upkeep import compact_lake
from chandlery.sources.landing import stream_landed
from chandlery.steps import Retry
from chandlery.streaming import consumer, monitors, publisher, trades
from chandlery.streaming.backlog import start_drain, stream_backlog_drain
from chandlery.streaming.live_feed import run_live_feed, series_totals
from chandlery.streaming.runtime import Batch
from tests.support import (
    START_MS,
    Landing,
    assert_matches_reference_sql,
    at_minute,
    candle,
    collect_map,
    record,
    make_trade,
    values,
)

ARRIVAL_ORDER_COLUMNS = {
    "ws_messages": ["message_id"],
    "kline_records": ["record_id"],
    "dead_letters": ["letter_id"],
    "bronze_trades": ["ingested_at", "trade_time", "trade_id"],
}

STREAMS = [
    ("ws_messages", publisher.stream_kline_publish),
    ("kline_records", consumer.stream_kline_consume),
    ("kline_records", consumer.stream_latest_kline),
    ("kline_records", consumer.stream_signals),
    ("kline_records", monitors.stream_exchange_divergence),
    ("kline_records", monitors.stream_freshness_lag),
    ("dead_letters", monitors.dead_letter_rates),
    ("bronze_trades", trades.stream_trade_ingest),
    ("bronze_trades", trades.stream_trade_candles),
    ("bronze_trades", trades.stream_large_trades),
    ("bronze_trades", trades.stream_activity_bursts),
]


def split_sample_into_batches(
    data_dir: str, name: str, cuts=(0.45, 0.8)
) -> list[list[dict]]:
    """Sort the sample input by arrival order and split it at the row-count fractions in `cuts`."""
    rows = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    rows.sort(key=lambda row: [row[column] for column in ARRIVAL_ORDER_COLUMNS[name]])
    return [
        rows[start:end]
        for start, end in pairwise(
            [0, *[int(fraction * len(rows)) for fraction in cuts], len(rows)]
        )
    ]


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a lake's stream and crashes it after its writes but before the checkpoint commit."""
    original_release = Batch.release
    failing_roots = set()

    def release_and_fail(batch):
        original_release(batch)
        if batch.folder.startswith(tuple(failing_roots)):
            raise OSError("power cut")

    def run_with_crash(lake, run_stream):
        failing_roots.add(lake.root)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_stream()
        failing_roots.remove(lake.root)

    monkeypatch.setattr(Batch, "release", release_and_fail)
    return run_with_crash


@pytest.fixture
def outage(monkeypatch):
    """Return a function that makes the next `failures` appends to a table fail."""

    def inject_append_failures(table, failures):
        original_append = table.append
        remaining_failures = iter(range(failures))

        def flaky_append(*args):
            if next(remaining_failures, None) is not None:
                raise OSError("storage is away")
            original_append(*args)

        monkeypatch.setattr(table, "append", flaky_append)

    return inject_append_failures


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("name", "stream"), STREAMS, ids=[stream.__name__ for _, stream in STREAMS]
)
def test_stream_matches_reference_sql_after_restarts_and_crash(
    spark, data_dir, tmp_path, crash, name, stream
):
    landing = Landing(tmp_path / stream.__name__)
    lake = Lake(spark)
    first_batch, second_batch, third_batch = split_sample_into_batches(data_dir, name)
    stream(spark, landing.add(name, first_batch), lake.root)
    crash(lake, lambda: stream(spark, landing.add(name, second_batch), lake.root))
    assert_matches_reference_sql(
        stream(spark, landing.add(name, third_batch), lake.root),
        data_dir,
        stream.__name__,
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "stream", [stream for _, stream in STREAMS], ids=lambda stream: stream.__name__
)
def test_stream_handles_unordered_edge_case_rows_in_one_batch(spark, odd_dir, stream):
    assert_matches_reference_sql(stream(spark, odd_dir), odd_dir, stream.__name__)


def test_dashboards_read_live_tables_before_and_after_compaction(spark, data_dir, lake):
    consumer.consume_landed(lake, data_dir, ["live", "signals"])
    for _ in range(2):
        for dashboard in (dash_live_prices, dash_signal_feed):
            assert_matches_reference_sql(
                dashboard(spark, data_dir, Scope(lake_dir=lake.root)),
                data_dir,
                dashboard.__name__,
            )
        compact_lake(lake)


def test_rejected_messages_are_dead_lettered_with_error_text(spark, data_dir):
    dead_letters_df = publisher.stream_dead_letters(spark, data_dir)
    assert_matches_reference_sql(
        dead_letters_df.drop("error_text"), data_dir, "rejected_messages"
    )
    assert all(values(dead_letters_df, "error_text"))


def test_batch_published_twice_is_consumed_once(spark, data_dir, landing, lake, crash):
    first_batch, second_batch = split_sample_into_batches(
        data_dir, "ws_messages", cuts=[0.5]
    )
    crash(lake, lambda: run_live_feed(lake, landing.add("ws_messages", first_batch)))
    consumer.start_consumer(
        publisher.lake_topic(lake).subscribe(spark), lake
    ).awaitTermination()
    run_live_feed(lake, landing.add("ws_messages", second_batch))
    closed_df = publisher.stream_kline_publish(spark, data_dir).where("is_closed")
    totals_df = series_totals(lake)
    assert sum(values(totals_df, "bronze_rows")) == closed_df.count()
    assert (
        sum(values(totals_df, "silver_rows"))
        == closed_df.select("record_key", "open_time").distinct().count()
    )


def test_publisher_continues_when_dead_letter_write_fails(
    spark, data_dir, lake, outage, caplog
):
    outage(lake.dead_letters, failures=1)
    topic = publisher.lake_topic(lake)
    with caplog.at_level(logging.ERROR):
        publisher.start_publisher(
            stream_landed(spark, data_dir, "ws_messages"), lake, topic
        ).awaitTermination()
    assert "storage is away" in caplog.text
    assert not topic.read(spark).isEmpty()


def test_consumer_retries_failed_writes_and_replay_restores_missing_rows(
    spark, landing, lake, outage
):
    retry_delays = []

    def consume(*records):
        stream_df = stream_landed(
            spark, landing.add("kline_records", records), "kline_records"
        )
        consumer.start_consumer(
            stream_df, lake, ["candles"], retry=Retry(sleep=retry_delays.append)
        ).awaitTermination()

    outage(lake.silver_klines, failures=5)
    consume(record(1, 0), record(2, 1, is_closed=False))
    consume(record(3, 1))
    assert retry_delays == [1, 2, 1, 2]
    assert values(lake.silver_klines.read(), "open_time") == [at_minute(1)]
    assert values(lake.dead_letters.read(), "letter_id", "reason") == [
        (1, "flush_failed_exhausted")
    ]
    dead_letter_replay(spark, landing.path, lake.root)
    assert values(lake.silver_klines.read(), "open_time") == [
        at_minute(0),
        at_minute(1),
    ]

    outage(lake.silver_klines, failures=3)
    outage(lake.dead_letters, failures=3)
    with pytest.raises(StreamingQueryException, match="storage is away"):
        consume(record(4, 2))
    consume()
    assert values(lake.silver_klines.read(), "open_time") == [
        at_minute(0),
        at_minute(1),
        at_minute(2),
    ]


def test_flush_recovery_restores_all_outputs_idempotently_and_preserves_newer_records(
    spark, landing, lake, outage, crash
):
    def consume(*records):
        stream_df = stream_landed(
            spark, landing.add("kline_records", records), "kline_records"
        )
        consumer.start_consumer(
            stream_df, lake, retry=Retry(waits=(0, 0))
        ).awaitTermination()

    for table in (
        lake.live_klines,
        lake.live_prices,
        lake.silver_klines,
        lake.bronze_klines,
        lake.signals,
    ):
        outage(table, failures=3)
    crash(
        lake,
        lambda: consume(
            *[record(n, n) for n in range(5)],
            record(5, 5, high=1e3),
            record(6, 7, is_closed=False),
        ),
    )
    consume(record(7, 5, published=0, close=7.0), record(8, 6, high=1e5))
    assert values(lake.signals.read(), "open_time") == [at_minute(6)]
    compact_lake(lake)
    for _ in range(2):
        consumer.recover_flushes(lake)
        assert values(lake.signals.read(), "open_time") == [at_minute(5), at_minute(6)]
        assert values(lake.bronze_klines.read(), "record_id") == [
            0,
            1,
            2,
            3,
            4,
            5,
            7,
            8,
        ]
    assert values(lake.live_klines.read(), "record_id") == [0, 1, 2, 3, 4, 6, 7, 8]
    assert values(lake.silver_klines.read(), "record_id") == [0, 1, 2, 3, 4, 7, 8]
    assert values(lake.live_prices.read(), "record_id") == [6]


def test_signal_state_write_succeeds_on_third_attempt(
    spark, landing, lake, monkeypatch
):
    original_carry, retry_delays = Batch.carry, []

    def flaky_carry(*args):
        if len(retry_delays) < 2:
            raise OSError("storage is away")
        original_carry(*args)

    monkeypatch.setattr(Batch, "carry", flaky_carry)
    stream_df = stream_landed(
        spark,
        landing.add("kline_records", [record(n, n) for n in range(5)]),
        "kline_records",
    )
    consumer.start_consumer(
        stream_df, lake, ["signals"], retry=Retry(sleep=retry_delays.append)
    ).awaitTermination()
    assert retry_delays == [1, 2]
    input_dir = landing.add("kline_records", [record(5, 5, high=1e3)])
    assert consumer.stream_signals(spark, input_dir, lake.root).count() == 1


def test_drain_limits_backlog_flush_size_and_flushes_new_records_on_trigger(
    spark, landing, lake
):
    backlog = [
        record(n, n, is_closed=n % 4 != 3, high=105.0 + 99 * (n == 8))
        for n in range(10)
    ]
    stream_df = stream_landed(
        spark, landing.add("kline_records", backlog), "kline_records"
    )
    query = start_drain(stream_df, lake, every="1 second", closed_per_flush=3)
    try:
        query.processAllAvailable()
        landing.add("kline_records", [record(10, 10)])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    flush_log = values(
        lake.flush_log.read(),
        "batch_no",
        "flush_no",
        "updates",
        "closed_candles",
        "signals",
    )
    assert flush_log == [
        (0, 0, 3, 3, 0),
        (0, 1, 4, 3, 0),
        (0, 2, 3, 2, 1),
        (1, 0, 1, 1, 0),
    ]
    assert values(
        lake.bronze_klines.read_versions().groupBy("load_id").count(), "count"
    ) == [1, 2, 3, 3]
    with pytest.raises(ValueError, match="another stream"):
        consumer.start_consumer(stream_df, lake, ["signals"])


def test_flushes_in_same_batch_share_output_files(spark, landing, lake):
    backlog_dir = landing.add("kline_records", [record(n, n) for n in range(40)])
    assert (
        values(
            stream_backlog_drain(spark, backlog_dir, lake.root, closed_per_flush=2),
            "closed_candles",
        )
        == [2] * 20
    )
    for table in (lake.bronze_klines, lake.silver_klines, lake.live_klines):
        flushes_df = table.read_versions().selectExpr(
            "record_id", "int(substring_index(load_id, '.', -1)) AS flush_no"
        )
        assert values(flushes_df, "record_id", "flush_no") == [
            (n, n // 2) for n in range(40)
        ]
        assert len(table.batches()) == len(table.read().inputFiles()) == 1


@pytest.mark.concurrent
@pytest.mark.parametrize("upkeep", [False, True], ids=["as streamed", "with upkeep"])
def test_keeps_last_received_record_regardless_of_timestamps(spark, tmp_path, upkeep):
    landing = Landing(tmp_path / str(upkeep))
    lake = Lake(spark)
    consumer.consume_landed(
        lake, landing.add("kline_records", [record(1, 0, published=9, close=9.0)])
    )
    if upkeep:
        compact_lake(lake)
    later_records = [
        record(2, 0, published=5, close=2.0),
        record(3, 0, published=4, close=3.0, is_closed=False),
    ]
    consumer.consume_landed(
        lake,
        landing.add(
            "kline_records", [*later_records, {**record(4, 0), "payload": None}]
        ),
    )
    assert values(lake.silver_klines.read(), "close_price") == [2.0]
    if upkeep:
        compact_lake(lake)
        rebuild_silver(lake, landing.path)
    assert values(lake.silver_klines.read(), "close_price") == [2.0]
    assert values(lake.live_klines.read(), "close_price", "is_closed") == [(3.0, 0)]
    assert values(lake.dead_letters.read(), "letter_id", "reason", "raw_b64") == [
        (4, "decode_error", "")
    ]


def test_landed_candle_is_restored_when_last_streamed_record_is_older(landing, lake):
    rebuild_silver(
        lake, landing.add("bronze_klines", [candle(0, 7.0, ingested_at=at_minute(7))])
    )
    for record_id, published, expected_close in [(1, 9, 100.0), (2, 5, 7.0)]:
        consumer.consume_landed(
            lake,
            landing.add("kline_records", [record(record_id, 0, published)]),
            ["candles"],
        )
        lake.silver_klines.compact()
        assert values(lake.silver_klines.read(), "close_price") == [expected_close]


def test_streams_accept_extreme_timestamps(spark, landing, lake):
    extreme_records = [
        record(2, 4, close_time=(START_MS + 299_999) * 1_000),
        record(3, 8, open_time=2**62, close_time=-(2**62)),
    ]
    input_dir = landing.add(
        "kline_records", [record(1, 0), *extreme_records, record(4, 12)]
    )
    assert monitors.stream_freshness_lag(spark, input_dir).isEmpty()
    assert monitors.stream_exchange_divergence(spark, input_dir).isEmpty()
    assert consumer.stream_kline_consume(spark, input_dir, lake.root).count() == 4
    assert lake.live_klines.read().count() == 4 and lake.dead_letters.is_empty()
    compact_lake(lake)
    build_gold(lake)
    assert lake.fact_candles.read().count() == 4


def test_correction_retracts_divergence_signal(spark, landing, lake):
    def run_divergence_monitor(*records):
        input_dir = landing.add("kline_records", records)
        return values(
            monitors.stream_exchange_divergence(spark, input_dir, lake.root),
            "high_close",
        )

    south_kwargs = {"exchange": "south"}
    divergent_records = [
        record(1, 0),
        record(2, 0, close=101.0, **south_kwargs),
        record(3, 1),
        record(4, 1, close=102.0, **south_kwargs),
    ]
    assert run_divergence_monitor(*divergent_records) == [101, 102]
    assert (
        run_divergence_monitor(
            record(5, 0, close=100.1, **south_kwargs),
            record(6, 1, close=0.0, **south_kwargs),
            record(7, 1, close=0.0),
        )
        == []
    )


def test_freshness_alert_opens_when_feed_is_stale_and_closes_when_it_resumes(
    spark, landing, lake
):
    def run_freshness_monitor(*records):
        alerts_df = monitors.stream_freshness_lag(
            spark, landing.add("kline_records", records), lake.root
        )
        return values(alerts_df, "exchange", "silent_from", "resumed_at", "lag_seconds")

    heartbeats = [
        record(n, 0, published=minute, exchange="south")
        for n, minute in enumerate([0, 5, 6], 2)
    ]
    assert run_freshness_monitor(record(1, 0, published=0), *heartbeats) == [
        ("north", at_minute(0), None, 360)
    ]
    assert run_freshness_monitor(record(5, 0, published=7.5)) == [
        ("north", at_minute(0), at_minute(7.5), 450)
    ]


def test_trade_stream_handles_duplicate_invalid_and_late_trades(spark, landing, lake):
    def run_trade_stream(*rows):
        stream_df = stream_landed(
            spark, landing.add("bronze_trades", rows), "bronze_trades"
        )
        trades.start_trade_stream(stream_df, lake).awaitTermination()

    run_trade_stream(
        make_trade(9, 0, delay=1, price=50.0),
        make_trade(9, 0, price=3.0),
        make_trade(2, 0.5, price=0.0),
        make_trade(3, 10),
    )
    run_trade_stream(
        make_trade(10, 0, delay=10, price=2.0),
        make_trade(5, 0, delay=10.02),
        make_trade(2, 0.5, delay=999),
        make_trade(9, 9_999),
    )
    assert collect_map(lake.silver_trades.read(), "trade_id", "price") == {
        "9": 3.0,
        "3": 100.0,
        "10": 2.0,
        "5": 100.0,
    }
    assert values(
        lake.trade_candles.read(), "open_price", "close_price", "trade_count"
    ) == [(2, 3, 2), (100, 100, 1)]
    assert values(lake.late_trades.read(), "trade_id") == ["5"]
    assert values(lake.dead_letters.read(), "topic") == ["trades.raw"]


def test_trade_deduplication_state_holds_only_key_and_first_batch_timestamp(
    spark, landing, lake
):
    trades.stream_trade_ingest(
        spark,
        landing.add(
            "bronze_trades", [make_trade(1, 0), make_trade(1, 0), make_trade(2, 1)]
        ),
        lake.root,
    )
    state_df = spark.read.format("statestore").load(
        f"{lake.stream_folder('trades-trades')}/progress"
    )
    assert (
        state_df.select("key.*").columns == ["trade_id", "exchange", "symbol"]
        and state_df.count() == 2
    )
    assert [dtype for _, dtype in state_df.select("value.*").dtypes] == ["timestamp"]
