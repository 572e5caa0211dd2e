"""Command-line interface with one subcommand per job, for manual or scheduled runs. Exits with status 1 on failure."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chandlery.models.regimes import LOOKBACK_DAYS
from chandlery.plans import (
    backfill,
    coins,
    converge,
    gold,
    refresh,
    regimes,
    replay,
    silver,
    upkeep,
    watchlists,
)
from chandlery.plans.catch_up import catch_up
from chandlery.plans.serving import serving_catalog
from chandlery.quality.gate import QualityError, enforce_quality
from chandlery.reports import REPORTS
from chandlery.session import build_session
from chandlery.sources.catalog import register_datasets
from chandlery.sources.database import Database
from chandlery.sources.history import Scope, open_history
from chandlery.sources.lake import Lake
from chandlery.sources.landing import stream_landed
from chandlery.sources.pages import PageFilter
from chandlery.sources.topics import KafkaTopic, Topic
from chandlery.streaming import consumer, monitors, publisher, trades
from chandlery.streaming.backlog import MAX_CLOSED_PER_FLUSH, start_drain

log = logging.getLogger(__name__)


class RunFailed(Exception):
    """Raised when a job completes with partial failures."""


def _parse_comma_list(text: str) -> list[str]:
    return [item.strip() for item in text.split(",") if item.strip()]


def _parse_datetime(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


_OPTIONS = {
    "data": ("--data", {"required": True, "help": "the landing folder"}),
    "lake": ("--lake", {"required": True, "help": "the lake's root folder"}),
    "from_lake": (
        "--lake",
        {"help": "read this lake's tables instead of the landed logs"},
    ),
    "exchange": ("--exchange", {"help": "only this exchange"}),
    "symbols": (
        "--symbols",
        {
            "type": _parse_comma_list,
            "default": (),
            "help": "only these symbols, comma-separated",
        },
    ),
    "timeframe": ("--timeframe", {"help": "only this timeframe"}),
    "days": (
        "--days",
        {"type": int, "help": "only this many days before the start of each run"},
    ),
    "as_of": (
        "--as-of",
        {
            "type": _parse_datetime,
            "help": "the time to count back from: ISO-8601 in UTC, or 'now'",
        },
    ),
    "lookback": (
        "--lookback-days",
        {"type": int, "default": LOOKBACK_DAYS, "help": "days of candles to read"},
    ),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "let a failed test stop the models after it"},
    ),
    "every": (
        "--every",
        {"help": "keep running, with a batch this often, such as '10 seconds'"},
    ),
    "batch_size": (
        "--batch-size",
        {"type": int, "help": "the most files, or Kafka records, in a batch"},
    ),
    "flush_size": (
        "--flush-size",
        {
            "type": int,
            "default": MAX_CLOSED_PER_FLUSH,
            "help": "closed candles to a flush",
        },
    ),
    "outputs": (
        "--outputs",
        {
            "type": _parse_comma_list,
            "default": consumer.OUTPUTS,
            "help": "only these, comma-separated",
        },
    ),
    "database": (
        "--database",
        {"default": "default", "help": "the catalog's database for the datasets"},
    ),
    "kafka": (
        "--kafka",
        {
            "help": "bootstrap servers of the candle topic; by default it is a folder of the lake"
        },
    ),
    "records": (
        "--data",
        {"help": "take records from this landing folder instead of the topic"},
    ),
    "url": ("--url", {"required": True, "help": "JDBC URL of the serving database"}),
    "properties": (
        "--properties",
        {"type": Path, "help": "JSON file of connection properties, such as the login"},
    ),
    "report": (
        "name",
        {
            "choices": sorted(REPORTS),
            "metavar": "NAME",
            "help": "see the command 'reports'",
        },
    ),
    "rows": ("--rows", {"type": int, "default": 50, "help": "how many rows to print"}),
    "output": (
        "--output",
        {"help": "write all rows as Parquet to this new folder instead of printing"},
    ),
}
_SCOPE_OPTIONS = ("data", "from_lake", "as_of", "exchange", "symbols")
_RECORD_OPTIONS = ("lake", "records", "every", "batch_size")

Command = Callable[[SparkSession, argparse.Namespace], object]


def _make_batch_command(
    job: Callable[[SparkSession, str, str], object],
) -> tuple[Command, tuple[str, ...]]:
    def command(spark: SparkSession, args: argparse.Namespace) -> None:
        job(spark, args.data, args.lake)

    command.__doc__ = job.__doc__
    return command, ("data", "lake")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill bronze and silver from landed history pages."""
    page_filter = PageFilter(args.exchange, args.symbols, args.timeframe, args.days)
    if failure_count := backfill.load_history(
        Lake(spark, args.lake), args.data, page_filter
    ):
        raise RunFailed(f"{failure_count} fetches failed; all others were loaded")


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh all gold models from silver and run their data tests."""
    statuses = gold.build_gold(Lake(spark, args.lake), args.strict)
    log.info("models: %s", statuses)
    if gold.FAILED in statuses.values():
        raise RunFailed("a model failed its tests")


def _regimes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify each day in the lookback window and upsert the results into the regime mart."""
    history = silver.load_candle_history(spark, args.data, args.lake, args.as_of)
    regimes.update_regimes(Lake(spark, args.lake), history, args.lookback_days)


def _sync_regimes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute regimes from the serving database's candles and append the results to that database."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    regimes.sync_regimes(spark, Database(args.url, properties), args.lookback_days)


def _expire_signals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove signals that are more than seven days old."""
    upkeep.expire_signals(Lake(spark, args.lake), args.as_of or datetime.now(UTC))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files written by streaming micro-batches and print the obsolete directories."""
    for obsolete_dir in upkeep.compact_lake(Lake(spark, args.lake)):
        print(obsolete_dir)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the candles, open-candle updates and signals left pending by failed flushes."""
    consumer.recover_flushes(Lake(spark, args.lake))


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the lake's datasets in the catalog. Configure a metastore to persist them across sessions."""
    register_datasets(Lake(spark, args.lake), args.database)


def _quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the data quality checks and abort on the first failure."""
    enforce_quality(open_history(spark, args.data, _scope(args)))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a report or write it to Parquet."""
    report_df = REPORTS[args.name].run(spark, args.data, _scope(args))
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(args.rows, truncate=60)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream WebSocket messages to the candle topic."""
    lake = Lake(spark, args.lake)
    messages_df = stream_landed(spark, args.data, "ws_messages", args.batch_size)
    publisher.start_publisher(
        messages_df, lake, _get_topic(lake, args), args.every
    ).awaitTermination()


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream candle records into the live, stored and signal tables."""
    lake = Lake(spark, args.lake)
    source = "kafka" if args.kafka and not args.data else "consumer"
    consumer.start_consumer(
        _read_record_stream(lake, args), lake, args.outputs, args.every, source=source
    ).awaitTermination()


def _drain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume the lake's topic or landed records, logging each flush and capping its number of closed candles."""
    lake = Lake(spark, args.lake)
    start_drain(
        _read_record_stream(lake, args), lake, args.every, args.flush_size
    ).awaitTermination()


def _make_stream_command(
    start_query: Callable, summary: str
) -> tuple[Command, tuple[str, ...]]:
    def command(spark: SparkSession, args: argparse.Namespace) -> None:
        lake = Lake(spark, args.lake)
        start_query(
            _read_record_stream(lake, args), lake, every=args.every
        ).awaitTermination()

    command.__doc__ = summary
    return command, (*_RECORD_OPTIONS, "kafka")


def _monitor_dead_letters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count landed dead-letter records by hour and reason."""
    dead_letters_df = stream_landed(spark, args.data, "dead_letters", args.batch_size)
    monitors.start_dead_letter_monitor(
        dead_letters_df, Lake(spark, args.lake), args.every
    ).awaitTermination()


def _stream_trades(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream trades into the lake and derive minute candles and signals from them."""
    lake = Lake(spark, args.lake)
    trades_df = stream_landed(spark, args.data, "bronze_trades", args.batch_size)
    trades.start_trade_stream(trades_df, lake, every=args.every).awaitTermination()


def _scope(args: argparse.Namespace) -> Scope:
    return Scope(args.as_of, args.exchange, args.symbols, args.lake)


def _get_topic(lake: Lake, args: argparse.Namespace) -> Topic:
    return (
        KafkaTopic(args.kafka)
        if getattr(args, "kafka", None)
        else publisher.lake_topic(lake)
    )


def _read_record_stream(lake: Lake, args: argparse.Namespace) -> DataFrame:
    if args.data:
        return stream_landed(lake.spark, args.data, "kline_records", args.batch_size)
    return _get_topic(lake, args).subscribe(lake.spark, args.batch_size)


_COMMANDS = {
    "init": _make_batch_command(refresh.initial_load),
    "refresh": _make_batch_command(refresh.scheduled_refresh),
    "catch-up": _make_batch_command(catch_up),
    "backfill": (
        _backfill,
        ("data", "lake", "exchange", "symbols", "timeframe", "days"),
    ),
    "update": _make_batch_command(backfill.incremental_update),
    "coins": _make_batch_command(coins.coin_metadata_refresh),
    "converge": _make_batch_command(converge.batch_stream_converge),
    "rebuild-silver": _make_batch_command(silver.silver_rebuild),
    "archive": _make_batch_command(silver.bronze_archive),
    "gold": (_gold, ("lake", "strict")),
    "fact-candles": _make_batch_command(gold.fact_candles),
    "mart-volatility": _make_batch_command(gold.mart_volatility),
    "mart-volume-profile": _make_batch_command(gold.mart_volume_profile),
    "dim-coin": _make_batch_command(gold.dim_coin),
    "dim-exchange": _make_batch_command(gold.dim_exchange),
    "regimes": (_regimes, ("data", "lake", "lookback", "as_of")),
    "sync-regimes": (_sync_regimes, ("url", "properties", "lookback")),
    "watchlists": _make_batch_command(watchlists.research_watchlists),
    "replay": _make_batch_command(replay.dead_letter_replay),
    "recover": (_recover, ("lake",)),
    "serve": _make_batch_command(serving_catalog),
    "register": (_register, ("lake", "database")),
    "expire-signals": (_expire_signals, ("lake", "as_of")),
    "compact": (_compact, ("lake",)),
    "quality": (_quality, _SCOPE_OPTIONS),
    "report": (_report, ("report", *_SCOPE_OPTIONS, "rows", "output")),
    "publish": (_publish, ("data", "lake", "kafka", "every", "batch_size")),
    "consume": (_consume, (*_RECORD_OPTIONS, "kafka", "outputs")),
    "drain": (_drain, (*_RECORD_OPTIONS, "flush_size")),
    "watch-divergence": _make_stream_command(
        monitors.start_divergence_monitor, "Flag exchanges that close apart."
    ),
    "watch-silence": _make_stream_command(
        monitors.start_silence_monitor, "Alert on markets that fall silent."
    ),
    "watch-letters": (_monitor_dead_letters, ("data", "lake", "every", "batch_size")),
    "trades": (_stream_trades, ("data", "lake", "every", "batch_size")),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="chandlery", description="A market-data lake on Spark."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this many cores of this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("reports", help="List the reports.")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__.splitlines()[0], description=command.__doc__
        )
        for flag, kwargs in map(_OPTIONS.get, options):
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    if args.command == "reports":
        print(
            "\n".join(f"{name:26}{report.summary}" for name, report in REPORTS.items())
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chandlery").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    try:
        command(spark or build_session(args.cores), args)
    except (FileNotFoundError, QualityError, RunFailed) as error:
        log.error("%s", error)
        return 1
    return 0
