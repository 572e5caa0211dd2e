"""Candle history for reports and models, deduplicated to the latest version of each candle."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions import ColumnOrName, as_column
from chandlery.functions.candles import MARKET_KEY, OHLCV, SERIES_KEY
from chandlery.functions.times import date_of, datetime_to_ms, timestamp_of
from chandlery.operators.picking import latest_per_key
from chandlery.session import materialize
from chandlery.sources.lake import Lake
from chandlery.sources.landing import max_landed_value, has_landed, read_landed

# Candle versions are ordered by ingestion time, with the value columns as tie-breakers.
_VERSION_ORDER = ("ingested_at", *OHLCV, "close_time", "quote_volume", "trade_count")


@dataclass(frozen=True)
class Scope:
    """The filters and data source for a report.

    `as_of` is the report's reference time: later candles are excluded and trailing windows end at it. It defaults to
    the time of the latest candle. `exchange` and `symbols` filter the markets. With `lake_dir`, candles are read from
    that lake's silver table instead of the landed bronze log, which avoids deduplicating them again, and its marts
    are reused for the dates that haven't changed since they were built.
    """

    as_of: datetime | None = None
    exchange: str | None = None
    symbols: Sequence[str] = ()
    lake_dir: str | None = None

    def covers(self, time_ms: ColumnOrName | None = None) -> Column:
        """Return a predicate for rows whose market is in scope and whose `time_ms`, if given, is not after `as_of`."""
        predicate = F.lit(True)
        if self.exchange is not None:
            predicate &= F.col("exchange") == self.exchange
        if self.symbols:
            predicate &= F.col("symbol").isin(*self.symbols)
        if self.as_of is not None and time_ms is not None:
            predicate &= as_column(time_ms) <= datetime_to_ms(self.as_of)
        return predicate


FULL_SCOPE = Scope()


def cast_bronze_to_silver(bronze: DataFrame) -> DataFrame:
    """Rename and cast bronze columns to match silver. `open_ms` keeps the open time in epoch milliseconds."""
    return bronze.withColumnsRenamed(
        {"open_time": "open_ms", "quote_asset_volume": "quote_volume"}
    ).withColumns(
        {"open_time": timestamp_of("open_ms"), "close_time": timestamp_of("close_time")}
    )


def read_bronze(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read all candle versions from the landed log and, if `lake_dir` is set, from that lake's bronze table."""
    bronze_table = Lake(spark, lake_dir).bronze_klines if lake_dir else None
    if bronze_table is None or bronze_table.is_empty():
        return read_landed(spark, data_dir, "bronze_klines")
    bronze = bronze_table.read().drop("record_id", "partition_date")
    if has_landed(spark, data_dir, "bronze_klines"):
        bronze = bronze.unionByName(read_landed(spark, data_dir, "bronze_klines"))
    return bronze


class CandleHistory:
    """Candle history backed by a log of `versions`. `last` is an inclusive lookback from `now_ms`, in milliseconds."""

    revisions: Mapping[str, str] | None = None

    def __init__(self, versions: DataFrame, scope: Scope = FULL_SCOPE):
        self._versions = versions
        self._scope = scope

    @cached_property
    def now_ms(self) -> int:
        """The scope's `as_of`, or the latest open time if unset. Using a literal enables time filter pushdown."""
        if self._scope.as_of is not None:
            return datetime_to_ms(self._scope.as_of)
        return self._newest_ms()

    @property
    def ends_at_newest(self) -> bool:
        """Whether `now_ms` equals the open time of the latest candle."""
        return self._scope.as_of is None or self.now_ms == self._newest_ms()

    def versions(
        self, timeframe: str | None = None, last: int | None = None
    ) -> DataFrame:
        """Return the stored rows without deduplication, for callers that tolerate duplicates."""
        df = self._versions.where(self._in_window(last))
        return df if timeframe is None else df.where(F.col("timeframe") == timeframe)

    def keys(self, timeframe: str | None = None, last: int | None = None) -> DataFrame:
        """Return the distinct candle keys: the series key and `open_ms`."""
        return self.versions(timeframe, last).select(*SERIES_KEY, "open_ms").distinct()

    def candles(self) -> DataFrame:
        """Return the latest version of each candle across all timeframes, with all columns."""
        return latest_per_key(self.versions(), ("open_ms", *SERIES_KEY), _VERSION_ORDER)

    def minutes(self, *measures: str, last: int | None = None) -> DataFrame:
        """Return the market key, `open_ms` and `measures` of the latest version of each 1m candle.

        Tie-breakers that come after the last requested measure can't affect the result, so they aren't read.
        """
        order_by = _VERSION_ORDER[: max(map(_VERSION_ORDER.index, measures)) + 1]
        latest = latest_per_key(
            self.versions("1m", last), ("open_ms", *MARKET_KEY), order_by
        )
        return latest.select(*MARKET_KEY, "open_ms", *measures)

    def settled(self, *measures: str, last: int) -> "CandleHistory":
        """Return a deduplicated, materialized history for repeated `minutes` calls within these bounds."""
        minutes = materialize(self.minutes(*measures, last=last)).withColumn(
            "timeframe", F.lit("1m")
        )
        history = DeduplicatedHistory(minutes, self._scope)
        history.now_ms = self.now_ms
        return history

    def stale_dates(self, table: str) -> list[str] | None:
        """Return the dates whose candles changed since the gold `table` was built, or None if it can't be reused."""
        return None

    def gold(self, table: str, fallback: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored gold `table` if it was built from exactly these candles; otherwise call `fallback`."""
        return fallback()

    def _newest_ms(self) -> int:
        return self._versions.agg(F.max("open_ms")).first()[0] or 0

    def _in_window(self, last: int | None) -> Column:
        in_scope = self._scope.covers("open_ms")
        return (
            in_scope
            if last is None
            else in_scope & (F.col("open_ms") >= self.now_ms - last)
        )


class LandedHistory(CandleHistory):
    """Candle history backed by the landed bronze log. The latest open time comes from file statistics if available."""

    def __init__(self, spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE):
        super().__init__(
            cast_bronze_to_silver(read_landed(spark, data_dir, "bronze_klines")), scope
        )
        self._data_dir = data_dir

    def _newest_ms(self) -> int:
        return (
            max_landed_value(
                self._versions.sparkSession,
                self._data_dir,
                "bronze_klines",
                "open_time",
            )
            or 0
        )


class DeduplicatedHistory(CandleHistory):
    """Candle history backed by rows that are already deduplicated."""

    def keys(self, timeframe: str | None = None, last: int | None = None) -> DataFrame:
        return self.versions(timeframe, last).select(*SERIES_KEY, "open_ms")

    def candles(self) -> DataFrame:
        return self.versions()

    def minutes(self, *measures: str, last: int | None = None) -> DataFrame:
        return self.versions("1m", last).select(*MARKET_KEY, "open_ms", *measures)

    def settled(self, *measures: str, last: int) -> CandleHistory:
        return self


class SilverHistory(DeduplicatedHistory):
    """Candle history backed by a lake's silver table, where time filters prune date partitions."""

    def __init__(self, lake: Lake, scope: Scope = FULL_SCOPE):
        # Capture revisions before reading the rows, so a batch that arrives in between still counts as unprocessed.
        self.revisions = lake.silver_klines.revisions()
        super().__init__(lake.silver_klines.read(), scope)
        self._lake = lake

    @cached_property
    def is_current(self) -> bool:
        """Whether the scope's `as_of` cutoff excludes no candles."""
        return self._scope.as_of is None or self.now_ms >= self._newest_ms()

    def where(self, date_filter: Column) -> CandleHistory:
        """Return the history filtered by a predicate on `partition_date`."""
        return DeduplicatedHistory(self.versions().where(date_filter), self._scope)

    def stale_dates(self, table: str) -> list[str] | None:
        built_from = self._lake.tables[table].head().built_from
        if (
            built_from is None
            or not built_from.keys() <= self.revisions.keys()
            or not self.is_current
        ):
            return None
        return sorted(
            name.partition("=")[2]
            for name, rev in self.revisions.items()
            if built_from.get(name) != rev
        )

    def stored(self, table: str) -> DataFrame:
        """Read the gold `table` as last built, filtered to the markets in scope."""
        return self._lake.tables[table].read(self._scope.covers())

    def gold(self, table: str, fallback: Callable[[], DataFrame]) -> DataFrame:
        return self.stored(table) if self.stale_dates(table) == [] else fallback()

    def _newest_ms(self) -> int:
        return (
            self._lake.silver_klines.last_partition().agg(F.max("open_ms")).first()[0]
            or 0
        )

    def _in_window(self, last: int | None) -> Column:
        predicate = super()._in_window(last)
        if last is not None:
            predicate &= F.col("partition_date") >= date_of(F.lit(self.now_ms - last))
        if self._scope.as_of is not None:
            predicate &= F.col("partition_date") <= date_of(F.lit(self.now_ms))
        return predicate


def open_history(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> CandleHistory:
    """Open the history for `scope`. Raise on an empty lake, since a mistyped path would otherwise pass every check."""
    if not scope.lake_dir:
        return LandedHistory(spark, data_dir, scope)
    lake = Lake(spark, scope.lake_dir)
    if lake.silver_klines.is_empty():
        raise FileNotFoundError(f"no silver candles in {lake.root}")
    return SilverHistory(lake, scope)


def open_bronze_history(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> CandleHistory:
    """Open the history for `scope` from bronze, even if a silver table exists."""
    return CandleHistory(
        cast_bronze_to_silver(read_bronze(spark, data_dir, scope.lake_dir)), scope
    )
