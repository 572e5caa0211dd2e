import json
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chandlery import Lake
from chandlery.cli import build_parser, main
from chandlery.quality.gate import QualityError, require_no_rows
from chandlery.session import get_shared_dir
from chandlery.sources.landing import SCHEMAS
from chandlery.sources.topics import FolderTopic
from chandlery.streaming.publisher import lake_topic
from tests.support import candle, make_daily_candles, market, make_page, record, values


@pytest.fixture
def run(spark):
    return partial(main, spark=spark)


def test_lists_commands_and_reports(run, capsys):
    assert "watch-silence" in build_parser().format_help()
    assert run(["reports"]) == 0
    assert "unusual_volume" in capsys.readouterr().out


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "command",
    [
        "init --data DATA",
        "refresh --data DATA",
        "catch-up --data DATA",
        "backfill --data DATA",
        "update --data DATA",
        "coins --data DATA",
        "converge --data DATA",
        "rebuild-silver --data DATA",
        "archive --data DATA",
        "gold --strict",
        "fact-candles --data DATA",
        "mart-volatility --data DATA",
        "mart-volume-profile --data DATA",
        "dim-coin --data DATA",
        "dim-exchange --data DATA",
        "regimes --data DATA --as-of now",
        "watchlists --data DATA",
        "replay --data DATA",
        "expire-signals",
        "compact",
        "recover",
        "register --database command_line",
        "drain --flush-size 5",
        "publish --data DATA --batch-size 1",
        "consume",
        "consume --data DATA --outputs live,signals",
        "watch-divergence --data DATA",
        "watch-silence --data DATA",
        "watch-letters --data DATA",
        "trades --data DATA",
    ],
)
def test_command_writes_no_rows_for_empty_inputs(spark, run, landing, command):
    lake = Lake(spark)
    assert (
        run(
            [landing.path if arg == "DATA" else arg for arg in command.split()]
            + ["--lake", lake.root]
        )
        == 0
    )
    assert all(table.is_empty() for table in lake.tables.values())


def test_backfill_exits_nonzero_on_failed_fetch_but_loads_other_symbols(
    run, landing, lake
):
    pages = [
        make_page(1, 5, {0: 1.0}),
        make_page(2, 5, {}, raw_symbol="BBB", candles=None, error_text="timeout"),
    ]
    command = [
        "backfill",
        "--data",
        landing.add("ohlcv_pages", pages),
        "--lake",
        lake.root,
    ]
    assert run(command) == 1
    assert values(lake.silver_klines.read(), "symbol") == ["AAA/USDT"]
    filter_args = [
        "--exchange",
        "north",
        "--symbols",
        "AAA/USDT, CCC",
        "--timeframe",
        "1m",
        "--days",
        "2",
    ]
    assert run(command + filter_args) == 0


def test_consume_gold_and_regimes_end_to_end(run, landing, lake):
    landing_dir = landing.add(
        "kline_records", [record(1, 0), record(2, 2_000, open=0.0)]
    )
    assert run(["consume", "--data", landing_dir, "--lake", lake.root]) == 0
    assert run(["gold", "--lake", lake.root, "--strict"]) == 1
    assert (
        run(
            [
                "regimes",
                "--data",
                landing_dir,
                "--lake",
                lake.root,
                "--lookback-days",
                "5",
            ]
        )
        == 0
    )
    assert values(lake.mart_market_regime.read(), "regime") == ["ranging"]


def test_consume_splits_topic_backlog_by_batch_size(spark, run, lake):
    topic = FolderTopic(lake_topic(lake).path, records_per_file=2)
    for load, record_ids in enumerate([[4, 0, 5, 2, 1, 3], [8, 7, 6]]):
        topic.publish(
            spark.createDataFrame(
                [record(n, n) for n in record_ids], SCHEMAS["kline_records"]
            ),
            f"feed-{load}",
        )
    assert (
        run(
            [
                "consume",
                "--lake",
                lake.root,
                "--batch-size",
                "2",
                "--outputs",
                "candles",
            ]
        )
        == 0
    )
    batches = (
        lake.bronze_klines.read_versions()
        .groupBy("load_id")
        .agg(F.sort_array(F.collect_list("record_id")))
    )
    assert [ids for _, ids in sorted(batches.collect())] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8],
    ]


def test_quality_gate_stops_at_first_failed_check(run, landing, caplog):
    command = [
        "quality",
        "--data",
        landing.add("bronze_klines", map(candle, range(1_000))),
    ]
    assert run(command) == 0
    violations = {
        ("row_count", "THIN/USDT"): candle(999, symbol="THIN/USDT"),
        ("model_tests", "timeframe"): candle(0, timeframe="8h"),
        ("freshness", "OLD/USDT"): candle(0, symbol="OLD/USDT"),
    }
    for (check, expected_detail), row in violations.items():
        landing.add("bronze_klines", [row])
        assert run(command) == 1
        assert (
            f"check '{check}' failed" in caplog.messages[-1]
            and expected_detail in caplog.messages[-1]
        )


def test_quality_gate_fails_on_missing_lake(run, landing, lake, caplog):
    assert run(["quality", "--data", landing.path, "--lake", lake.root]) == 1
    assert "no silver candles" in caplog.messages[-1]


def test_quality_error_message_is_truncated(spark):
    with pytest.raises(
        QualityError,
        match=r"""check 'ids' failed on \{"id":0\}.*\{"id":19\} and more$""",
    ):
        require_no_rows("ids", spark.range(1_000))


def test_printed_report_preserves_sort_order(run, landing, capsys):
    closes = {"CALM/USDT": [1.0, 1.1], "NEW/USDT": [1.0], "WILD/USDT": [1.0, 9.0]}
    landing_dir = landing.add(
        "bronze_klines",
        [
            row
            for symbol in closes
            for row in make_daily_candles(closes[symbol], symbol=symbol)
        ],
    )
    assert run(["report", "realized_volatility_scan", "--data", landing_dir]) == 0
    assert sorted(closes, key=capsys.readouterr().out.index) == [
        "WILD/USDT",
        "CALM/USDT",
        "NEW/USDT",
    ]


def test_report_reads_json_lines_and_writes_parquet(spark, run, tmp_path):
    (tmp_path / "markets.json").write_text(
        "\n".join(json.dumps(market(s)) for s in ("A/USDT", "A/EUR", "AB/USD"))
    )
    assert (
        run(
            [
                "report",
                "symbol_rule_audit",
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path / "audit"),
            ]
        )
        == 0
    )
    stored = values(
        spark.read.parquet(str(tmp_path / "audit")), "stream_symbol", "verdict"
    )
    assert stored == [("A/BUSD", "different"), ("A/USDT", "same"), ("AEUR", "unsplit")]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
