"""Tests for incremental loads and failure recovery on a lake already written to by streams or earlier runs. All inputs are synthetic."""

from itertools import count
from pathlib import Path

import pytest

from chandlery import Lake, session
from chandlery.dashboards.history import dash_regime_table
from chandlery.models.volatility import DAILY_BAR_COLUMNS
from chandlery.plans import backfill, gold, refresh, silver, upkeep
from chandlery.plans.catch_up import audited_catch_up, catch_up
from chandlery.quality.model_tests import dq_model_tests
from chandlery.research.screener import daily_market_scan
from chandlery.research.volatility import regime_summary
from chandlery.sources.catalog import register_datasets
from chandlery.sources.tables import Table
from chandlery.streaming.consumer import consume_landed
from tests.support import (
    MINUTES_PER_DAY,
    Landing,
    assert_matches_reference_sql,
    assert_same_rows,
    at_minute,
    candle,
    make_daily_candles,
    collect_map,
    make_page,
    record,
    collect_dicts,
    make_snapshot,
    values,
)

DAY = MINUTES_PER_DAY


def list_parquet_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def rewritten_partitions(files_before: set[Path], table: Table) -> list[str]:
    """Return the values of the partitions where files were added or removed."""
    return sorted(
        {
            file.parent.name.partition("=")[2]
            for file in files_before ^ list_parquet_files(table)
        }
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("job", "candle_count"),
    [
        (gold.fact_candles, "count(*)"),
        (gold.gold_build, "sum(row_count) FILTER (WHERE model = 'fact_candles')"),
        (backfill.incremental_update, "count(*)"),
        (refresh.scheduled_refresh, "sum(candle_count)"),
    ],
)
def test_merges_streamed_and_landed_candles_in_any_order(
    spark, tmp_path, job, candle_count
):
    landing = Landing(tmp_path / job.__name__)
    lake = Lake(spark)
    consume_landed(lake, landing.add("kline_records", [record(1, 50)]), ["candles"])
    for landed_candles, expected_count in [
        (map(candle, range(50)), 51),
        ([candle(-DAY)], 52),
    ]:
        assert (
            job(spark, landing.add("bronze_klines", landed_candles), lake.root)
            .selectExpr(candle_count)
            .first()[0]
            == expected_count
        )


def test_upsert_breaks_ties_by_greater_values_regardless_of_file_order(landing, lake):
    silver.upsert_new_bronze_files(
        lake, landing.add("bronze_klines", [candle(0, 2.0), candle(1, 1.0)])
    )
    silver.upsert_new_bronze_files(
        lake, landing.add("bronze_klines", [candle(0, 1.0), candle(1, 2.0)])
    )
    assert values(lake.silver_klines.read(), "close_price") == [2.0, 2.0]


def test_refresh_rewrites_only_affected_partitions_and_matches_full_build(
    spark, landing, lake
):
    landing.add(
        "bronze_klines",
        make_daily_candles([100.0 + day % 7 for day in range(0, 70)], high_price=120.0)[
            ::5
        ],
    )
    landing.add("coin_snapshots", [make_snapshot(1)])
    landing.add(
        "ohlcv_pages",
        [make_page(day, day * DAY + 9, {day * DAY + 1: 50.0}) for day in range(3)],
    )
    refresh.scheduled_refresh(spark, landing.path, lake.root)
    files_before = {
        name: list_parquet_files(table) for name, table in lake.tables.items()
    }

    landing.add("ohlcv_pages", [make_page(9, 55 * DAY + 9, {55 * DAY + 1: 7.0})])
    assert_matches_reference_sql(
        refresh.scheduled_refresh(spark, landing.path, lake.root),
        landing.path,
        "scheduled_refresh",
    )
    assert {
        name: partitions
        for name, table in lake.tables.items()
        if (partitions := rewritten_partitions(files_before[name], table))
    } == {
        "bronze_klines": ["2025-04-25"],
        "silver_klines": ["2025-04-25"],
        "fact_candles": ["202504"],
        "mart_volatility": ["202504", "202505"],
    }
    fact_rows = collect_dicts(lake.fact_candles.read().drop("month_key"))
    mart_df = lake.mart_volatility.read()
    assert_same_rows(
        collect_dicts(mart_df.drop("month_key", *DAILY_BAR_COLUMNS)),
        collect_dicts(gold.mart_volatility(spark, "", lake.root)),
    )
    assert_same_rows(fact_rows, collect_dicts(gold.fact_candles(spark, "", lake.root)))


def test_facts_are_sorted_in_small_splits_regardless_of_session_split_size(
    spark, landing, lake, monkeypatch
):
    silver.upsert_new_bronze_files(
        lake, landing.add("bronze_klines", make_daily_candles([1.0, 2.0, 3.0, 4.0]))
    )
    monkeypatch.setattr(
        session,
        "SORTED_SPLIT_BYTES",
        max(file.stat().st_size for file in list_parquet_files(lake.silver_klines)),
    )
    large_split_session = spark.newSession()
    large_split_session.conf.set("spark.sql.files.minPartitionNum", 1)
    large_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    gold.build_gold(Lake(large_split_session, lake.root))
    assert len(list_parquet_files(lake.fact_candles)) == 4 and values(
        lake.fact_candles.read(), "close_price"
    ) == [1, 2, 3, 4]
    assert large_split_session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert (
        session.with_small_splits(large_split_session).conf.get(
            "spark.sql.files.minPartitionNum"
        )
        == "1"
    )


def test_late_arriving_page_is_evaluated_with_other_pages_of_its_fetch(landing, lake):
    failed_page = make_page(
        1, 9, {}, raw_symbol="BBB", candles=None, error_text="timeout"
    )
    backfill.load_new_pages(
        lake, landing.add("ohlcv_pages", [failed_page, make_page(2, 9, {0: 1.0})])
    )
    late_pages = [
        make_page(3, 9, {0: 5.0}, raw_symbol="BBB"),
        make_page(4, 9, {0: 2.0, 1: 3.0}),
    ]
    backfill.load_new_pages(lake, landing.add("ohlcv_pages", late_pages))
    assert values(lake.silver_klines.read(), "close_price") == [1.0, 3.0]


def test_quality_warnings_persist_for_unchanged_month(spark, landing, lake):
    catch_up(
        spark, landing.add("bronze_klines", [candle(0, timeframe="1M")]), lake.root
    )
    assert (
        catch_up(spark, landing.add("bronze_klines", [candle(40 * DAY)]), lake.root)[
            "stg_klines"
        ]
        == "warned"
    )


def test_catch_up_recovers_from_crash_after_each_table_write(
    spark, landing, lake, monkeypatch
):
    catch_up(
        spark, landing.add("bronze_klines", make_daily_candles([1.0, 2.0])), lake.root
    )
    landing.add(
        "bronze_klines",
        [candle(DAY, 4.0, ingested_at=at_minute(9 * DAY)), candle(2 * DAY, 8.0)],
    )
    original_save, written_paths = Table._save, set()

    def fail_after_first_write(table, *args):
        original_save(table, *args)
        if table.path not in written_paths:
            written_paths.add(table.path)
            raise OSError("power cut")

    monkeypatch.setattr(Table, "_save", fail_after_first_write)
    for crash_count in count():
        try:
            catch_up(spark, landing.path, lake.root)
            break
        except OSError:
            assert values(lake.fact_candles.read(), "close_price") in (
                [1, 2],
                [1, 4, 8],
            )
    assert crash_count == 2
    assert_matches_reference_sql(
        lake.mart_volatility.read().drop("month_key", *DAILY_BAR_COLUMNS),
        landing.path,
        "mart_volatility",
    )


def test_audited_catch_up_reports_added_and_replaced_counts(spark, landing, lake):
    catch_up(
        spark,
        landing.add("bronze_klines", [candle(0), candle(1), candle(2), candle(DAY)]),
        lake.root,
    )
    landing.add(
        "kline_records",
        [record(1, 0, published=0), record(2, 2, close=7.0), record(3, DAY + 1)],
    )
    audit_df = audited_catch_up(
        spark,
        landing.add("bronze_klines", [candle(1, ingested_at=at_minute(5))]),
        lake.root,
    )
    columns = (
        "candle_count",
        "added_count",
        "replaced_count",
        "day_close",
        "day_volume",
        "earlier_vol_30d",
    )
    assert values(audit_df, *columns) == [
        (2, 1, 0, 100, 101, 0),
        (3, 0, 1, 7, 102, None),
    ]


def test_catch_up_merges_landed_and_streamed_candles_in_one_write(spark, landing, lake):
    catch_up(
        spark,
        landing.add("bronze_klines", make_daily_candles([1.0, 2.0, 3.0])),
        lake.root,
    )
    files_before = list_parquet_files(lake.silver_klines)
    landing.add("kline_records", [record(1, DAY, published=9 * DAY, close=7.0)])
    landing.add("bronze_klines", [candle(2 * DAY, 8.0, ingested_at=at_minute(9 * DAY))])
    for expected_replaced in (1, 0):
        audit_df = audited_catch_up(spark, landing.path, lake.root)
        assert values(audit_df, "day_close", "replaced_count") == [
            (1, 0),
            (7, expected_replaced),
            (8, expected_replaced),
        ]
    assert values(lake.silver_klines.read_versions(), "close_price") == [1, 7, 8]
    assert rewritten_partitions(files_before, lake.silver_klines) == [
        "2025-03-02",
        "2025-03-03",
    ]


def test_signal_retention_resumes_existing_signal_stream(spark, landing, lake):
    consume_landed(
        lake,
        landing.add(
            "kline_records", [*[record(n, n) for n in range(5)], record(5, 5, high=1e3)]
        ),
    )
    retention_df = upkeep.signal_retention(
        spark, landing.add("kline_records", [record(6, 6, high=1e5)]), lake.root
    )
    assert values(retention_df, "expired_count", "kept_count") == [(0, 2)]


def test_registered_datasets_stay_current_in_other_sessions_after_each_load_type(
    spark, landing, lake
):
    dataset_types = register_datasets(lake, "served")
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase("served")
    assert len(dataset_types) == 15 and all(
        reader_session.table(name).isEmpty() for name in dataset_types
    )

    def read_daily_closes() -> list[float]:
        return list(
            collect_map(
                reader_session.table("v_daily_klines"), "trade_date", "day_close"
            ).values()
        )

    silver.upsert_new_bronze_files(
        lake, landing.add("bronze_klines", make_daily_candles([1.0, 2.0]))
    )
    assert read_daily_closes() == [1, 2]
    corrections = [
        record(1, DAY, published=DAY + 9, close=3.0),
        record(2, DAY, close=4.0),
        record(3, 0, published=0),
    ]
    consume_landed(lake, landing.add("kline_records", corrections), ["candles"])
    assert read_daily_closes() == [1, 4]
    upkeep.compact_lake(lake)
    assert (
        read_daily_closes() == [1, 4]
        and reader_session.table("bronze_klines").count() == 3
    )
    silver.rebuild_silver(lake, landing.add("bronze_klines", [candle(2 * DAY, 5.0)]))
    assert read_daily_closes() == [1, 4, 5]
    assert (
        register_datasets(lake, "served") == dataset_types
        and reader_session.table("served.stg_klines").count() == 3
    )


def test_dataset_reads_do_not_shuffle_by_partition_date(spark, landing, lake):
    silver.upsert_new_bronze_files(
        lake, landing.add("bronze_klines", make_daily_candles([1.0, 2.0]))
    )
    register_datasets(lake, "spread")
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for name in ("silver_klines", "rt_latest_kline"):
        plan = (
            reader_session.table(f"spread.{name}")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert "hashpartitioning(partition_date" not in plan and "Join" not in plan
    assert values(reader_session.table("spread.silver_klines"), "close_price") == [1, 2]
