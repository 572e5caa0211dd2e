"""Consume the candle topic into the live, bronze, silver and signal tables."""

import logging
from collections.abc import Collection, Iterator
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chandlery.functions.candles import CANDLE_COLUMNS, MARKET_KEY, SERIES_KEY
from chandlery.models.candles import latest_minute_candles, to_live, to_silver
from chandlery.models.signals import (
    HISTORY_LENGTH,
    drop_late_and_duplicate_candles,
    closed_minute_candles,
    detect_signals,
)
from chandlery.operators.picking import latest_per_key, top_per_key
from chandlery.sources.files import glob_paths
from chandlery.sources.lake import Lake
from chandlery.sources.landing import stream_landed
from chandlery.sources.letters import DECODE_ERROR, FLUSH_FAILED, to_dead_letters
from chandlery.sources.records import decode_records, record_payload, updates_to_bronze
from chandlery.sources.tables import StreamTable
from chandlery.steps import DEFAULT_RETRY, Retry, run_concurrently
from chandlery.streaming.runtime import Batch, start_stream

log = logging.getLogger(__name__)

OUTPUTS = ("live", "candles", "signals", "letters")


class TableWrite(NamedTuple):
    """A micro-batch's rows for one table. If the write fails, `in_full` (default: `rows`) is staged for recovery."""

    table: StreamTable
    rows: DataFrame
    in_full: DataFrame | None = None


class Flush:
    """Decodes a micro-batch once and writes it to the output tables, retrying each write independently."""

    def __init__(self, batch: Batch, lake: Lake, retry: Retry):
        self.batch = batch
        self._lake = lake
        self._retry = retry
        rejected_payload = F.when(F.isnotnull("problem"), F.col("payload"))
        self._decoded = batch.cached(
            decode_records(batch.rows).withColumn("payload", rejected_payload)
        )
        self.updates = self._decoded.where(F.isnull("problem"))
        self._closed = self.updates.where("is_closed")

    @cached_property
    def new_signals(self) -> DataFrame:
        """The signals triggered by this batch's candles."""
        return detect_signals(self._judged_candles).where("is_new")

    def run(self, outputs: Collection[str]) -> bool:
        """Write `outputs` and return whether all table writes succeeded.

        If a write fails, the closed candles are dead-lettered, its rows are staged for `recover_flushes`, and the
        stream continues. If the dead letters, staged rows or per-market history can't be written, the batch fails and
        is replayed on restart.
        """
        writes = list(self._writes(outputs))
        steps = [partial(self._failure_of, write) for write in writes]
        steps += [self._carry_history] if "signals" in outputs else []
        steps += [self._keep_invalid] if "letters" in outputs else []
        failures = [
            (write, error)
            for write, error in zip(writes, run_concurrently(self._lake.spark, *steps))
            if error
        ]
        if failures:
            self._hold_back([write for write, _ in failures], failures[0][1])
        return not failures

    def store(self, write: TableWrite) -> None:
        """Attempt a table write once, without retrying."""
        self.batch.store(write.table, write.rows)

    @cached_property
    def _judged_candles(self) -> DataFrame:
        return self.batch.cached(
            drop_late_and_duplicate_candles(
                self.batch.after_carried("candles", closed_minute_candles(self.updates))
            )
        )

    def _writes(self, outputs: Collection[str]) -> Iterator[TableWrite]:
        if "live" in outputs:
            live_df = to_live(self.updates)
            yield TableWrite(
                self._lake.live_klines,
                latest_per_key(live_df, ("open_time", *SERIES_KEY), ["record_id"]),
                live_df,
            )
            yield TableWrite(self._lake.live_prices, latest_minute_candles(live_df))
        if "candles" in outputs:
            bronze_df = updates_to_bronze(self._closed)
            yield TableWrite(self._lake.silver_klines, to_silver(bronze_df, "stream"))
            yield TableWrite(self._lake.bronze_klines, bronze_df)
        if "signals" in outputs:
            yield TableWrite(self._lake.signals, self.new_signals)

    def _failure_of(self, write: TableWrite) -> str | None:
        step_name = f"writing {write.table.layout.folder}"
        # Skip batches already written or staged before a restart; otherwise recovery would write them twice.
        if write.table.has_batch(self.batch.load_id):
            return None
        if self._lake.held_for(write.table).has_batch(self.batch.load_id):
            return f"{step_name} failed before the restart"
        try:
            self._retry.run(step_name, lambda: self.store(write))
        except Exception as error:
            return f"{step_name} failed: {' '.join(str(error).splitlines()[:2])}"
        return None

    def _carry_history(self) -> None:
        history_df = top_per_key(
            self._judged_candles, MARKET_KEY, [F.desc("open_ms")], HISTORY_LENGTH
        )
        self._retry.run(
            "writing the history",
            lambda: self.batch.carry("candles", history_df.drop("is_new", "place")),
        )

    def _keep_invalid(self) -> None:
        invalid_df = self._decoded.where(F.isnotnull("problem"))
        dead_letters_df = _build_dead_letters(
            invalid_df, DECODE_ERROR, F.col("problem"), F.col("payload")
        )
        self._retry.run(
            "writing dead letters",
            lambda: self.batch.store(self._lake.dead_letters, dead_letters_df),
        )

    def _hold_back(self, failed_writes: list[TableWrite], error: str) -> None:
        log.error("batch %d is held back: %s", self.batch.number, error)
        dead_letters_df = _build_dead_letters(
            self._closed, FLUSH_FAILED, F.lit(error), record_payload()
        )
        load_id = self.batch.load_id
        self._retry.run(
            "writing dead letters",
            lambda: self._lake.dead_letters.append(
                dead_letters_df, f"unflushed.{load_id}"
            ),
        )
        for table, df, full_df in failed_writes:
            stage_rows = partial(
                self._lake.held_for(table).append,
                df if full_df is None else full_df,
                load_id,
            )
            self._retry.run(f"holding back {table.layout.folder}", stage_rows)


def recover_flushes(lake: Lake) -> None:
    """Replay the rows staged by failed flushes, with one write per table and without rereading the topic.

    Rows keep their record IDs, so they never overwrite later records. Each staged batch gets a deterministic load ID
    derived from its own, so recovery is idempotent across reruns and crashes.
    """

    def recover_table(table: StreamTable) -> None:
        recovery_table = lake.held_for(table)
        if batches := recovery_table.batches():
            table.append(
                recovery_table.read_versions(batches), "recovered", F.col("load_id")
            )
            recovery_table.retire(batches)
            log.info("%s: %d held batches restored", table.layout.folder, len(batches))

    tables = (
        lake.live_klines,
        lake.live_prices,
        lake.silver_klines,
        lake.bronze_klines,
        lake.signals,
    )
    run_concurrently(lake.spark, *[partial(recover_table, table) for table in tables])


def claim_outputs(
    lake: Lake, outputs: Collection[str], source: str = "consumer"
) -> str:
    """Return the stream name for `outputs`. Raise if they are unknown or overlap another output group of `source`."""
    if not set(outputs) <= set(OUTPUTS):
        raise ValueError(f"outputs must be among {list(OUTPUTS)}")
    for claimed in _output_groups(lake, source):
        if claimed & set(outputs) and claimed != set(outputs):
            raise ValueError(
                f"another stream writes {sorted(claimed)} to {lake.root}; consume just these outputs"
            )
    return "-".join([source, *sorted(outputs)])


def start_consumer(
    records_df: DataFrame,
    lake: Lake,
    outputs: Collection[str] = OUTPUTS,
    trigger_interval: str | None = None,
    retry: Retry = DEFAULT_RETRY,
    source: str = "consumer",
) -> StreamingQuery:
    """Consume records into `outputs`. Each combination of `source` and `outputs` has its own checkpoint and state."""
    name = claim_outputs(lake, outputs, source)
    return start_stream(
        records_df,
        lake,
        name,
        lambda batch: Flush(batch, lake, retry).run(outputs),
        trigger_interval,
    )


def consume_landed(
    lake: Lake, data_dir: str, outputs: Collection[str] = OUTPUTS
) -> Lake:
    """Consume newly landed records into `outputs`, resuming each output's existing stream if it has one."""
    groups = [claimed for claimed in _output_groups(lake) if claimed & set(outputs)]
    for group in filter(None, [*groups, set(outputs).difference(*groups)]):
        start_consumer(
            stream_landed(lake.spark, data_dir, "kline_records"), lake, group
        ).awaitTermination()
    return lake


def stream_kline_consume(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Consume the landed records into all tables and return the silver candles with their bronze row counts."""
    lake = consume_landed(Lake(spark, lake_dir), data_dir)
    bronze_by_candle = lake.bronze_klines.read().groupBy(
        F.col("open_time").alias("open_ms"), *SERIES_KEY
    )
    return (
        lake.silver_klines.read()
        .join(
            bronze_by_candle.agg(F.count("*").alias("bronze_rows")),
            ["open_ms", *SERIES_KEY],
            "left",
        )
        .select(
            *CANDLE_COLUMNS,
            "ingested_at",
            F.zeroifnull("bronze_rows").alias("bronze_rows"),
        )
    )


def stream_latest_kline(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the live table: the latest update of each open or closed candle, including late arrivals."""
    live_table = consume_landed(Lake(spark, lake_dir), data_dir, ["live"]).live_klines
    return live_table.read().select(*CANDLE_COLUMNS, "is_closed", "updated_at")


def stream_signals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Emit volume-spike and large-candle signals as minute candles close, and return the stored signals."""
    return (
        consume_landed(Lake(spark, lake_dir), data_dir, ["signals"])
        .signals.read()
        .drop("month_key")
    )


def _output_groups(lake: Lake, source: str = "consumer") -> list[set[str]]:
    """Return the set of outputs for each stream previously started for `source`."""
    return [
        set(name.split("-")[1:])
        for name in glob_paths(lake.spark, lake.stream_folder(""), f"{source}-*")
    ]


def _build_dead_letters(
    records_df: DataFrame, reason: str, error: Column, raw: Column
) -> DataFrame:
    return to_dead_letters(
        records_df,
        letter_id="record_id",
        reason=F.lit(reason),
        error=error,
        raw=raw,
        time="published_at",
    )
