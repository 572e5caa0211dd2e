"""Tests for batch job writes to the lake, covering reruns, partial loads and failures. All inputs are synthetic."""

import logging
import uuid
from datetime import date
from pathlib import Path

import pytest

from chandlery import Scope
from chandlery.models.volatility import DAILY_BAR_COLUMNS
from chandlery.plans import (
    backfill,
    coins,
    gold,
    refresh,
    replay,
    silver,
    upkeep,
    watchlists,
)
from chandlery.research.volatility import realized_volatility_scan
from chandlery.sources.pages import PageFilter
from chandlery.steps import Retry
from chandlery.streaming.consumer import consume_landed
from tests.support import (
    MINUTES_PER_DAY,
    Landing,
    assert_matches_reference_sql,
    at_minute,
    candle,
    make_daily_candles,
    make_dead_letter,
    collect_map,
    market,
    make_page,
    payload,
    record,
    make_snapshot,
    values,
)

DAY = MINUTES_PER_DAY


def read_silver_closes(lake):
    return collect_map(lake.silver_klines.read(), "open_time", "close_price")


def make_flaky_step(failure_count: int, then=None):
    """Return a step that raises OSError on its first `failure_count` calls and delegates to `then` afterwards."""
    failures = iter(range(failure_count))

    def step(*args):
        if next(failures, None) is not None:
            raise OSError("storage is away")
        return then(*args)

    return step


@pytest.fixture
def small_inputs(landing):
    landing.add("bronze_klines", make_daily_candles([1.0, 2.0, 3.0]))
    landing.add("markets", [market("AAA/USDT")])
    landing.add("coin_snapshots", [make_snapshot(1), make_snapshot(2, id="other-aaa")])
    fetched_closes = {DAY: 7.0, 2 * DAY + 1: 8.0, 3 * DAY: 9.0}
    return landing.add(
        "ohlcv_pages", [make_page(1, 3 * DAY + 1, fetched_closes, raw_symbol="AAAUSDT")]
    )


def test_backfill_skips_failed_fetches_and_invalid_entries(landing, lake):
    complete_page = make_page(2, 3, {-5: 1.0, 0: 2.0, 1: None, 3: 4.0})
    complete_page["candles"] += [
        None,
        {**complete_page["candles"][1], "close_price": 99.0},
    ]
    partial_fetch_pages = [
        make_page(3, 3, {2: 5.0}, raw_symbol="BBB"),
        make_page(4, 3, {}, raw_symbol="BBB", candles=None, error_text="timeout"),
    ]
    landing_dir = landing.add(
        "ohlcv_pages",
        [
            complete_page,
            make_page(5, 3, {0: 98.0}),
            make_page(1, 2, {-5: 97.0}),
            *partial_fetch_pages,
        ],
    )
    for _ in range(2):
        assert backfill.load_history(lake, landing_dir) == 1
    assert read_silver_closes(lake) == {at_minute(-5): 1.0, at_minute(0): 2.0}
    assert values(lake.failed_fetches.read(), "raw_symbol", "error_text") == [
        ("BBB", "timeout")
    ]
    assert [
        ".parquet" in name for name in values(lake.bronze_klines.read(), "source_file")
    ] == [True] * 3


def test_filtered_backfill_preserves_other_candles(landing, lake):
    landing.add("markets", [market("AAA/USDT"), market("BBB/USDT")])
    fetches = [
        {},
        {"raw_symbol": "BBBUSDT"},
        {"exchange": "south"},
        {"timeframe": "1h"},
    ]
    landing_dir = landing.add(
        "ohlcv_pages",
        [
            make_page(n, DAY + 5, {0: 1.0, 5: 2.0}, **fetch)
            for n, fetch in enumerate(fetches)
        ],
    )
    backfill.load_history(lake, landing_dir, PageFilter(symbols=["BBB/USDT"]))
    backfill.load_history(
        lake, landing_dir, PageFilter("north", ["AAA/USDT"], "1m", days=1)
    )
    stored = values(lake.silver_klines.read(), "symbol", "close_price")
    assert stored == [("AAA/USDT", 2), ("BBB/USDT", 1), ("BBB/USDT", 2)]


def test_incremental_update_does_not_overwrite_newer_rows(spark, landing, lake):
    landing.add(
        "bronze_klines",
        [
            candle(0),
            candle(1, ingested_at=at_minute(10)),
            candle(2, ingested_at=at_minute(11)),
            candle(4),
        ],
    )
    landing_dir = landing.add(
        "ohlcv_pages",
        [make_page(1, 10, {9 - DAY: 7.0, 0: 7.0, 1: 7.0, 2: 7.0, 3: 7.0})],
    )
    outcomes = collect_map(
        backfill.incremental_update(spark, landing_dir, lake.root),
        "open_time",
        "outcome",
    )
    assert list(outcomes.values()) == [
        "replaced",
        "replaced",
        "kept",
        "inserted",
        "kept",
    ]
    first_run_closes = read_silver_closes(lake)
    backfill.incremental_update(spark, landing_dir, lake.root)
    assert read_silver_closes(lake) == first_run_closes
    assert lake.bronze_klines.read().count() == 4


def test_silver_rebuild_preserves_backfilled_rows(spark, landing, lake):
    landing.add("bronze_klines", [candle(0)])
    landing_dir = landing.add("ohlcv_pages", [make_page(1, 10, {1: 7.0})])
    backfill.load_history(lake, landing_dir)
    silver.silver_rebuild(spark, landing_dir, lake.root)
    assert values(spark.table("stg_klines"), "close_price") == [7.0, 100.0]


@pytest.mark.parametrize("stream_first", [True, False])
def test_upsert_keeps_latest_version_and_prefers_stream_on_ties(
    landing, lake, stream_first
):
    landing.add("kline_records", [record(n, n, published=9 + n) for n in range(3)])
    landing_dir = landing.add(
        "ohlcv_pages", [make_page(1, 10, dict.fromkeys(range(3), 7.0))]
    )
    loads = [
        lambda: consume_landed(lake, landing_dir, ["candles"]),
        lambda: backfill.load_history(lake, landing_dir),
    ]
    for load in loads if stream_first else reversed(loads):
        load()
    assert list(
        collect_map(lake.silver_klines.read(), "open_time", "origin").values()
    ) == ["backfill", "stream", "stream"]


def test_rearchiving_overwrites_only_matching_date_partition(
    spark, landing, lake, tmp_path
):
    silver.bronze_archive(
        spark,
        landing.add("bronze_klines", make_daily_candles([1.0, 2.0]) * 2),
        lake.root,
    )
    silver.bronze_archive(
        spark,
        Landing(tmp_path / "again").add("bronze_klines", [candle(DAY, 3.0)]),
        lake.root,
    )
    assert values(silver.read_archive(lake), "close_price") == [1.0, 1.0, 3.0]
    assert values(silver.read_archive(lake, first=date(2025, 3, 2)), "close_price") == [
        3.0
    ]


def test_reloading_old_coin_snapshots_updates_only_that_date(spark, landing, lake):
    landing.add(
        "coin_snapshots",
        [
            make_snapshot(1),
            make_snapshot(2, day=1, market_cap_rank=None),
            make_snapshot(3, id=None),
        ],
    )
    assert coins.load_coins(lake, landing.path) == 1
    provider_edge_cases = [
        {**make_snapshot(n, id=name), "provider": name}
        for n, name in enumerate(["", "a/b=é"], 5)
    ]
    landing_dir = landing.add(
        "coin_snapshots",
        [make_snapshot(4, loaded_day=9, name="Reloaded"), *provider_edge_cases],
    )
    assert_matches_reference_sql(
        coins.coin_metadata_refresh(spark, landing_dir, lake.root),
        landing_dir,
        "coin_metadata_refresh",
    )
    assert values(lake.bronze_coins.read(), "snapshot_id") == [1, 2, 4, 5, 6]
    assert values(lake.invalid_snapshots.read(), "snapshot_id") == [3]
    dim_coin_df = gold.dim_coin(spark, landing_dir, lake.root).where(
        "coin_id = 'aaa-coin'"
    )
    assert values(dim_coin_df, "coin_name", "market_cap_rank") == [("Aaa", None)]


def test_strict_build_skips_downstream_models_after_failed_test(landing, lake):
    silver.rebuild_silver(lake, landing.add("bronze_klines", [candle(0)]))
    assert set(gold.build_gold(lake, strict=True).values()) == {"passed"}
    silver.rebuild_silver(
        lake, landing.add("bronze_klines", [candle(0, timeframe="1M")])
    )
    assert gold.build_gold(lake, strict=True) == {
        "stg_klines": "failed",
        "fact_candles": "skipped",
        "mart_volatility": "skipped",
        "dim_coin": "passed",
    }
    assert lake.fact_candles.read().count() == 1
    assert gold.build_gold(lake)["stg_klines"] == "warned"
    assert lake.fact_candles.read().count() == 2


def test_incremental_gold_build_matches_full_rebuild(landing, lake):
    candles = make_daily_candles(
        [100.0 + day % 7 for day in range(70)], high_price=120.0
    )
    silver.upsert_new_bronze_files(
        lake, landing.add("bronze_klines", [*candles[:50], candle(5, 90.0)])
    )
    gold.build_gold(lake)
    march_files = sorted(Path(lake.fact_candles.path).glob("*/month_key=202503/*"))
    silver.upsert_new_bronze_files(lake, landing.add("bronze_klines", candles[50:]))
    gold.build_gold(lake)
    assert (
        sorted(Path(lake.fact_candles.path).glob("*/month_key=202503/*"))
        == march_files
        != []
    )
    assert_matches_reference_sql(
        lake.fact_candles.read().drop("month_key"), landing.path, "fact_candles"
    )
    assert_matches_reference_sql(
        lake.mart_volatility.read().drop("month_key", *DAILY_BAR_COLUMNS),
        landing.path,
        "mart_volatility",
    )


def test_lake_report_reads_mart_unless_as_of_is_historical(spark, landing, lake):
    silver.rebuild_silver(
        lake,
        landing.add(
            "bronze_klines", [*make_daily_candles([1.0, 2.0]), candle(DAY + 9, 4.0)]
        ),
    )
    gold.build_gold(lake)
    current_df, historical_df = (
        realized_volatility_scan(spark, "", Scope(as_of, lake_dir=lake.root))
        for as_of in (None, at_minute(DAY))
    )
    assert all("mart_volatility" in file for file in current_df.inputFiles())
    assert (values(current_df, "atr_14d"), values(historical_df, "atr_14d")) == (
        [1.5],
        [0.5],
    )


def test_refresh_retries_failed_step_and_is_idempotent(
    spark, small_inputs, lake, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(
        refresh, "load_coins", make_flaky_step(2, then=coins.load_coins)
    )
    for _ in range(2):
        result_df = refresh.scheduled_refresh(
            spark, small_inputs, lake.root, Retry(sleep=retry_delays.append)
        )
        assert_matches_reference_sql(result_df, small_inputs, "scheduled_refresh")
    assert retry_delays == [1, 2]


def test_refresh_skips_gold_build_after_failed_load(
    spark, small_inputs, lake, monkeypatch
):
    monkeypatch.setattr(refresh, "load_coins", make_flaky_step(3))
    with pytest.raises(OSError, match="storage is away"):
        refresh.scheduled_refresh(spark, small_inputs, lake.root, Retry(waits=(0, 0)))
    assert lake.fact_candles.is_empty() and not lake.silver_klines.is_empty()


def test_replay_restores_missing_candles_once_and_retains_unrecoverable_dead_letters(
    spark, landing, lake
):
    landing.add("bronze_klines", [candle(0)])
    recoverable = [
        make_dead_letter(n, payload(minute, close=float(n)).encode())
        for n, minute in enumerate([0, 1, 1], 1)
    ]
    # Deliberately unrecoverable: invalid UTF-8, malformed Base64, an open candle, and a different failure reason.
    unrecoverable = [
        make_dead_letter(4, b"\xff" + payload(2).encode()),
        make_dead_letter(5, b"", raw_b64="!!", ts_utc="never"),
        make_dead_letter(6, payload(3, is_closed=False).encode()),
        make_dead_letter(7, payload(4).encode(), reason="decode_error"),
    ]
    landing_dir = landing.add("dead_letters", recoverable + unrecoverable)
    first_run_df = replay.dead_letter_replay(spark, landing_dir, lake.root)
    assert values(first_run_df, "letter_id", "letter_count", "outcome") == [
        (1, 1, "already_stored"),
        (3, 2, "restored"),
    ]
    assert (
        values(replay.dead_letter_replay(spark, landing_dir, lake.root), "outcome")
        == ["already_stored"] * 2
    )
    assert (
        read_silver_closes(lake) == {at_minute(1): 3.0}
        and lake.bronze_klines.read().count() == 1
    )
    assert values(lake.unrecovered_letters.read(), "letter_id") == [4, 5, 6, 7]


def test_retention_deletes_only_expired_signals(spark, landing, lake):
    baseline_records = [record(n, n - 3 * DAY) for n in range(5)]
    spike_records = [
        record(5 + n, minute, published=minute, high=10.0 ** (n + 3))
        for n, minute in enumerate([-DAY, 0, 1])
    ]
    landing_dir = landing.add(
        "kline_records",
        [*baseline_records, *spike_records, {**record(9, 7 * DAY), "payload": None}],
    )
    summary_columns = ("expired_count", "kept_count", "oldest_kept")
    assert values(
        upkeep.signal_retention(spark, landing_dir, lake.root), *summary_columns
    ) == [(2, 1, at_minute(1))]
    assert values(
        spark.read.parquet(lake.signals.path).dropna(subset="signal_type"), "month_key"
    ) == [202503]
    assert values(
        upkeep.signal_retention(spark, landing_dir, lake.root), *summary_columns
    ) == [(0, 1, at_minute(1))]


def test_watchlists_preserve_listed_since_across_refreshes(spark, landing, lake):
    def refresh_watchlists(day, ranks):
        landing.add(
            "bronze_klines",
            [candle(day * DAY, symbol=f"{ticker}/USDT") for ticker in ranks],
        )
        listings = [
            make_snapshot(
                10 * day + n, day, id=ticker, symbol=ticker, market_cap_rank=rank
            )
            for n, (ticker, rank) in enumerate(ranks.items())
        ]
        return watchlists.research_watchlists(
            spark, landing.add("coin_snapshots", listings), lake.root
        )

    refresh_watchlists(0, {"STAYS": 1, "LEAVES": 2, "JOINS": 99})
    watchlists_df = refresh_watchlists(1, {"STAYS": 1, "LEAVES": 99, "JOINS": 2})
    assert collect_map(watchlists_df, "symbol", "listed_since") == {
        "STAYS/USDT": at_minute(0),
        "JOINS/USDT": at_minute(DAY),
    }
