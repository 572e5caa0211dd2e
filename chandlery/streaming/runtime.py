"""Micro-batch streaming runtime that stores checkpoints and state in the lake."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chandlery.sources.lake import Lake
from chandlery.sources.tables import StreamTable

# Use RocksDB for state that is too large for the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = threading.Lock()


class Batch:
    """A single micro-batch. All operations are idempotent, because Spark replays batches that did not complete."""

    def __init__(self, rows: DataFrame, number: int, stream_id: str, folder: str):
        self.rows = rows
        self.number = number
        self.load_id = f"{stream_id}-{number:010d}"
        self.folder = folder
        self._cached: list[DataFrame] = []

    def cached(self, rows: DataFrame) -> DataFrame:
        """Cache `rows` until the batch ends."""
        self._cached.append(rows.persist())
        return rows

    def store(self, table: StreamTable, rows: DataFrame) -> None:
        """Append `rows` to `table`, adding a `batch_no` column for tables that are versioned by it."""
        table.append(rows.withColumn("batch_no", F.lit(self.number)), self.load_id)

    def carry(self, name: str, rows: DataFrame) -> None:
        """Save `rows` as state for the next batch. A stream that saves state under `name` must do so in every batch.

        Ordered state is written to Parquet because a state store would send all of a market's input to the single
        task that owns its state. Writes alternate between two directories, so a replayed batch can still read its
        initial state.
        """
        rows.write.parquet(self._carried_path(name, self.number), mode="overwrite")

    def after_carried(self, name: str, rows: DataFrame) -> DataFrame:
        """Union `rows`, flagged `is_new`, with the state that the previous batch saved under `name`."""
        new_rows = rows.withColumn("is_new", F.lit(True))
        if self.number == 0:
            return new_rows
        previous_state = rows.sparkSession.read.schema(rows.schema).parquet(
            self._carried_path(name, self.number - 1)
        )
        return new_rows.union(previous_state.withColumn("is_new", F.lit(False)))

    def release(self) -> None:
        """Unpersist all DataFrames cached by this batch."""
        for rows in reversed(self._cached):
            rows.unpersist()

    def _carried_path(self, name: str, number: int) -> str:
        return f"{self.folder}/carried/{name}/{number % 2}"


def start_stream(
    source: DataFrame,
    lake: Lake,
    name: str,
    handler: Callable[[Batch], None],
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of `source` to `handler`, checkpointing progress under `name` after it returns.

    If `every` is a trigger interval such as '10 seconds', the stream runs until stopped; otherwise it processes the
    available data and terminates. `settings` apply only to this stream.
    """
    folder = lake.stream_folder(name)
    # Spark disables adaptive query execution for a stateful stream's plan; restore it for jobs on the batch output.
    aqe_settings = {
        "spark.sql.adaptive.enabled": source.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )
    }

    def run_batch(rows: DataFrame, number: int) -> None:
        # The query ID is stored in the checkpoint, so a stream with a new checkpoint won't overwrite earlier batches.
        stream_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(rows, number, stream_id[:8], folder)
        try:
            with _session_settings(rows.sparkSession, aqe_settings):
                handler(batch)
        finally:
            batch.release()

    writer = source.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A stream copies the session config at startup, so the original settings can be restored immediately afterwards.
    with _START_LOCK, _session_settings(source.sparkSession, settings or {}):
        return writer.foreachBatch(run_batch).start()


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
