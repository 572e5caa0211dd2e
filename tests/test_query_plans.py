"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from chandlery import Scope
from chandlery.dashboards.live import dash_live_prices
from chandlery.plans.gold import gold_build
from chandlery.plans.silver import rebuild_silver
from chandlery.reports import REPORTS
from chandlery.research.anomalies import long_wick_scan
from chandlery.research.distributions import bull_bear_ratio
from chandlery.research.screener import daily_market_scan
from chandlery.research.signals import signal_history
from chandlery.streaming.consumer import consume_landed
from tests.support import make_daily_candles, record

# These reports end in a global aggregation, which merges its partial results in a single task.
GLOBAL_AGGREGATE_REPORTS = {"data_quality_run", "dq_model_tests"}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so queries are planned as they would be for large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 2_000,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def two_days(landing):
    return landing.add("bronze_klines", make_daily_candles([1.0, 2.0]))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def whole_plan(spark, monkeypatch):
    """Return a function that captures the physical plans of a DataFrame and all of its upstream checkpoints."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    return lambda build_df: plans.clear() or "\n".join(
        [get_executed_plan(build_df()), *plans]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_avoids_broadcast_cartesian_product_and_single_partition(
    spark, two_days, name
):
    plan = get_executed_plan(REPORTS[name].compute(spark, two_days))
    assert not re.search("Broadcast|Cartesian|BatchEvalPython", plan)
    assert name in GLOBAL_AGGREGATE_REPORTS or "Exchange SinglePartition" not in plan


def test_pushes_down_filters_prunes_columns_and_deduplicates_before_shuffle(
    spark, data_dir
):
    plan = get_executed_plan(bull_bear_ratio(spark, data_dir))
    assert "EqualTo(timeframe,1m)" in plan and "GreaterThanOrEqual(open_time," in plan
    assert "volume" not in plan
    assert re.search(
        r"Exchange hashpartitioning\(open_ms.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_top_n_query_avoids_full_sort(spark, data_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(long_wick_scan(spark, data_dir))


def test_signal_window_is_partitioned_by_market_slice(spark, data_dir):
    window_input_plan = get_executed_plan(signal_history(spark, data_dir)).split(
        "RowFrame, -60, -1"
    )[-1]
    assert (
        "_slice"
        in re.search(r"Exchange hashpartitioning\(.*", window_input_plan).group()
    )


def test_report_on_silver_prunes_partitions_and_shuffles_only_aggregates(
    spark, two_days, lake
):
    rebuild_silver(lake, two_days)
    plan = get_executed_plan(
        bull_bear_ratio(spark, two_days, Scope(lake_dir=lake.root))
    )
    assert re.search(r"PartitionFilters: \[.*partition_date#\d+ >= 2025-01-31", plan)
    assert plan.count("Exchange") == 1 and "Window" not in plan


@pytest.mark.parametrize(
    "name",
    ["anomaly_feed", "intraday_range_anomalies", "data_quality_run", "dq_model_tests"],
)
def test_bronze_is_scanned_and_deduplicated_once(spark, two_days, whole_plan, name):
    plan = whole_plan(lambda: REPORTS[name].compute(spark, two_days))
    assert (
        plan.count("FileScan") == 1
        and len(re.findall("WindowGroupLimit.*Final", plan)) == 1
    )


def test_screener_reads_only_mart_and_thirty_days_of_silver(
    spark, two_days, lake, whole_plan
):
    gold_build(spark, two_days, lake.root)
    plan = whole_plan(
        lambda: daily_market_scan(spark, two_days, Scope(lake_dir=lake.root))
    )
    mart_scan, silver_scan = re.findall("FileScan.*", plan)
    assert "gold/mart_volatility" in mart_scan
    assert re.search(
        r"silver/klines.*PartitionFilters: \[.*partition_date#\d+ >= 2025-01-31",
        silver_scan,
    )


def test_live_prices_read_one_row_per_market_and_batch(spark, landing, lake):
    consume_landed(
        lake, landing.add("kline_records", [record(n, n) for n in range(9)]), ["live"]
    )
    assert (
        spark.read.parquet(
            *dash_live_prices(spark, "", Scope(lake_dir=lake.root)).inputFiles()
        ).count()
        == 1
    )
