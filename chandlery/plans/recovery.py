"""Reconcile records from failed flushes after a storage outage, and audit their recovery."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.candles import SERIES_KEY
from chandlery.functions.encodings import text_from_base64
from chandlery.session import materialize
from chandlery.sources.lake import Lake
from chandlery.sources.letters import FLUSH_FAILED
from chandlery.sources.records import valid_updates
from chandlery.streaming.consumer import recover_flushes


def reconcile_flushes(lake: Lake, records: DataFrame) -> DataFrame:
    """Count closed, stored and dead-lettered records and pending writes per series of the consumed `records`.

    `lost_records` counts closed records that are neither stored nor dead-lettered, and must be 0.
    """
    dead_letters = lake.dead_letters.read(F.col("reason") == FLUSH_FAILED)
    dead_lettered = valid_updates(
        dead_letters.select(F.col("letter_id").alias("record_id"), _payload())
    )
    closed = valid_updates(records).where("is_closed")
    stored = lake.bronze_klines.read().dropna(subset="record_id")
    lost = closed.join(
        stored.select("record_id").union(dead_lettered.select("record_id")),
        "record_id",
        "left_anti",
    )
    dfs_by_metric = {
        "closed_records": closed,
        "stored_records": stored,
        "dead_lettered_records": dead_lettered,
    }
    return _aggregate_per_series(
        {**dfs_by_metric, **_read_pending_writes(lake, "held"), "lost_records": lost}
    )


def audited_recovery(lake: Lake) -> DataFrame:
    """Recover failed flushes and return, per series, the recovered counts and the resulting table totals."""
    recovered = {
        name: materialize(df.select(*SERIES_KEY))
        for name, df in _read_pending_writes(lake, "recovered").items()
    }
    recover_flushes(lake)
    live = lake.live_klines.read()
    silver = lake.silver_klines.read()
    stored = {
        "live_rows": live,
        "bronze_rows": lake.bronze_klines.read(),
        "silver_rows": silver,
        "signal_rows": _with_minute_timeframe(lake.signals.read()),
    }
    return _aggregate_per_series(
        recovered | stored, live_volume="live_rows", silver_volume="silver_rows"
    )


def _payload() -> Column:
    return text_from_base64("raw_b64").alias("payload")


def _with_minute_timeframe(signals: DataFrame) -> DataFrame:
    return signals.withColumn("timeframe", F.lit("1m"))


def _read_pending_writes(lake: Lake, prefix: str) -> dict[str, DataFrame]:
    updates, signals = (
        lake.held_for(table).read_versions()
        for table in (lake.live_klines, lake.signals)
    )
    return {
        f"{prefix}_updates": updates,
        f"{prefix}_signals": _with_minute_timeframe(signals),
    }


def _aggregate_per_series(
    dfs_by_metric: dict[str, DataFrame], **volumes: str
) -> DataFrame:
    """Count each DataFrame's rows per series, in a column named by its key, and sum the volume of those in `volumes`."""
    tagged_dfs = [
        df.select(
            *SERIES_KEY,
            F.lit(name).alias("kind"),
            "volume" if name in volumes.values() else F.lit(0.0),
        )
        for name, df in dfs_by_metric.items()
    ]
    kind = F.col("kind")
    return (
        reduce(DataFrame.union, tagged_dfs)
        .toDF(*SERIES_KEY, "kind", "volume")
        .groupBy(*SERIES_KEY)
        .agg(
            *[F.count_if(kind == name).alias(name) for name in dfs_by_metric],
            *[
                F.sum(F.when(kind == tag, F.col("volume")).otherwise(0.0)).alias(name)
                for name, tag in volumes.items()
            ],
        )
    )
