"""Ordered window functions for keys too large for one task.

`Window.partitionBy(key)` sorts all of a key's rows in one task. These operators split each key into slices that are
processed in parallel, giving each slice only the rows or aggregates it needs from the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions import ColumnOrName
from chandlery.functions.times import period_number

SLICE_COLUMN = "_slice"

Aggregate = Callable[[str], Column]

# Slice width as a multiple of the window's lookback. At 32, about 3% of the rows are processed twice.
_LOOKBACKS_PER_SLICE = 32


def overlapping_slices(df: DataFrame, position_col: str, lookback: int) -> DataFrame:
    """Split rows into slices by the integer `position_col`, each overlapping the previous by `lookback` positions.

    A window partitioned by the key and `SLICE_COLUMN` can then look back that far. The duplicated rows are flagged
    with `is_lead_in` and must be dropped afterwards.
    """
    width = lookback * _LOOKBACKS_PER_SLICE
    slice_ids = F.sequence(
        period_number(position_col, width),
        period_number(F.col(position_col) + lookback, width),
    )
    exploded = df.select("*", F.posexplode(slice_ids).alias("is_lead_in", SLICE_COLUMN))
    return exploded.withColumn("is_lead_in", F.col("is_lead_in") > 0)


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `key` and sorted by `order`, which must be a total ordering.

    `coarse` lists expressions that bucket that ordering, coarsest first, such as the day of a timestamp. Each must be
    non-decreasing in sort order. Rows are sliced by the finest level, and coarser levels see only slice aggregates.
    """

    key: Sequence[str]
    order: Sequence[ColumnOrName]
    coarse: Sequence[Column]

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's 0-based position within its key as `output_col`."""
        return self._with_running(df, F.sum, F.lit(1), output_col).fillna(
            {output_col: 0}
        )

    def with_earlier_min(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the minimum of `value_col` over the key's preceding rows as `output_col` (null for the first row)."""
        return self._with_running(df, F.min, F.col(value_col), output_col)

    def with_trailing(
        self, df: DataFrame, lookback: int, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add `aggregates` over up to `lookback` preceding rows, and the count of those rows as `trailing_rows`."""
        trailing_window = (
            Window.partitionBy(*self.key, SLICE_COLUMN)
            .orderBy("_position")
            .rowsBetween(-lookback, -1)
        )
        return (
            overlapping_slices(
                self.with_position(df, "_position"), "_position", lookback
            )
            .repartition(*self.key, SLICE_COLUMN)
            .withColumns(
                {
                    name: aggregate.over(trailing_window)
                    for name, aggregate in aggregates.items()
                }
            )
            .where(~F.col("is_lead_in"))
            .select(
                *df.columns,
                *aggregates,
                F.least("_position", F.lit(lookback)).alias("trailing_rows"),
            )
        )

    def _with_running(
        self, df: DataFrame, agg_fn: Aggregate, value: Column, output_col: str
    ) -> DataFrame:
        levels = {f"_level_{index}": level for index, level in enumerate(self.coarse)}
        running = _running_aggregate(
            df.withColumns({**levels, "_value": value}),
            self.key,
            list(levels),
            self.order,
            agg_fn,
        )
        return running.select(*df.columns, F.col("_value").alias(output_col))


def _running_aggregate(
    df: DataFrame,
    key_cols: Sequence[str],
    levels: list[str],
    order_by: Sequence[ColumnOrName],
    agg_fn: Aggregate,
) -> DataFrame:
    """Replace `_value` with its running aggregate over the key's preceding rows.

    Each slice is seeded with an extra first row holding the aggregate of all preceding slices. The seed values are
    themselves a running aggregate, computed recursively at the next coarser level.
    """
    preceding_window = Window.partitionBy(*reversed(levels), *key_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if not levels:
        return df.withColumn(
            "_value", agg_fn("_value").over(preceding_window.orderBy(*order_by))
        )
    slice_totals = df.groupBy(*levels, *key_cols).agg(agg_fn("_value").alias("_value"))
    seed_rows = _running_aggregate(
        slice_totals, key_cols, levels[:-1], levels[-1:], agg_fn
    )
    return (
        df.withColumn("_is_row", F.lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            "_value",
            agg_fn("_value").over(
                preceding_window.orderBy(F.asc_nulls_first("_is_row"), *order_by)
            ),
        )
        .where("_is_row")
        .drop("_is_row")
    )
