"""Drain a backlog of records in bounded flushes and log each flush.

Each micro-batch is split, in record order, into flushes with a fixed number of closed candles. In every table, each
flush gets its own load ID as a section of the batch's load. One job per table writes all of a batch's flushes to shared
files, where they become visible together, so job and directory counts don't grow with the number of flushes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chandlery.operators.ranking import number_rows
from chandlery.sources.lake import Lake
from chandlery.sources.landing import stream_landed
from chandlery.sources.tables import SECTION
from chandlery.steps import DEFAULT_RETRY, Retry
from chandlery.streaming.consumer import OUTPUTS, Flush, TableWrite, claim_outputs
from chandlery.streaming.runtime import Batch, start_stream

MAX_CLOSED_PER_FLUSH = 50
FLUSH_INTERVAL = "10 seconds"


class BoundedFlushes(Flush):
    """Writes one micro-batch, splitting each table's rows into bounded flushes."""

    def __init__(self, batch: Batch, lake: Lake, retry: Retry, closed_per_flush: int):
        super().__init__(batch, lake, retry)
        self._flushes = assign_flush_numbers(
            self.updates.select("record_id", "is_closed", "published_at"),
            closed_per_flush,
        )
        # Cache the signals, since both the signal table write and the summary read them.
        batch.cached(self.new_signals)

    def store(self, write: TableWrite) -> None:
        df = write.rows.join(self._flushes.select("record_id", "flush_no"), "record_id")
        self.batch.store(
            write.table, df.withColumn(SECTION, F.format_string("%010d", "flush_no"))
        )

    def summary(self) -> DataFrame:
        """Return one row of summary metrics per flush."""
        signal_counts_df = self.new_signals.groupBy("record_id").agg(
            F.count("*").alias("signals")
        )
        return (
            self._flushes.join(signal_counts_df, "record_id", "left")
            .groupBy("flush_no")
            .agg(
                F.min("record_id").alias("first_record_id"),
                F.max("record_id").alias("last_record_id"),
                F.max("published_at").alias("last_published_at"),
                F.count("*").alias("updates"),
                F.count_if("is_closed").alias("closed_candles"),
                F.zeroifnull(F.sum("signals")).alias("signals"),
            )
        )


def assign_flush_numbers(updates_df: DataFrame, closed_per_flush: int) -> DataFrame:
    """Add a zero-based `flush_no` in `record_id` order, incremented after every `closed_per_flush` closed candles."""
    ranked_df = number_rows(updates_df, ["record_id"], "rank")
    closed_first_df = number_rows(
        ranked_df, [F.desc("is_closed"), "record_id"], "rank_by_kind"
    )
    open_rank = F.col("rank_by_kind") - ranked_df.where("is_closed").count()
    closed_before = F.when(F.col("is_closed"), F.col("rank_by_kind") - 1).otherwise(
        F.col("rank") - open_rank
    )
    return closed_first_df.select(
        *updates_df.columns, F.floor(closed_before / closed_per_flush).alias("flush_no")
    )


def start_drain(
    records_df: DataFrame,
    lake: Lake,
    every: str | None = FLUSH_INTERVAL,
    closed_per_flush: int = MAX_CLOSED_PER_FLUSH,
    retry: Retry = DEFAULT_RETRY,
) -> StreamingQuery:
    """Consume records into all tables, flushing after `closed_per_flush` closed candles or at the `every` interval.

    Record IDs must be unique. The query shares its checkpoint and candle history with the all-outputs consumer, so
    either can resume where the other stopped.
    """

    def process_batch(batch: Batch) -> None:
        flushes = BoundedFlushes(batch, lake, retry, closed_per_flush)
        summary_df = flushes.summary().withColumn(
            "is_stored", F.lit(flushes.run(OUTPUTS))
        )
        retry.run(
            "writing the flush log", lambda: batch.store(lake.flush_log, summary_df)
        )

    return start_stream(
        records_df, lake, claim_outputs(lake, OUTPUTS), process_batch, every
    )


def stream_backlog_drain(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    closed_per_flush: int = MAX_CLOSED_PER_FLUSH,
) -> DataFrame:
    """Drain the landed records in flushes of `closed_per_flush` closed candles and return the full flush log."""
    lake = Lake(spark, lake_dir)
    start_drain(
        stream_landed(spark, data_dir, "kline_records"), lake, None, closed_per_flush
    ).awaitTermination()
    return lake.flush_log.read().drop("month_key")
