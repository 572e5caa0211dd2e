"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.operators.windows import SLICE_COLUMN, overlapping_slices


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    salt_by: str,
    how: str = "inner",
    num_salts: int = 16,
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, salting each key into `num_salts` buckets by the `salt_by` column.

    The salt is a hash, so partitioning is deterministic across task retries. There is no broadcast hint: Spark
    broadcasts a side if it is small enough, and splits any salted partition that is still too large.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, [*key_cols, "_salt"], how).drop("_salt")


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    lookback_ms: int,
    output_col: str,
) -> DataFrame:
    """Join each left row to its key's latest right row where left time - `lookback_ms` < right time <= left time.

    Both sides need `time_col` in milliseconds, and `right` must be unique by key and time. The match is added as the
    struct `output_col`, or null if there is none. The sides are unioned and sorted within time slices, which avoids
    a many-to-many range join.
    """
    right_struct = F.struct(
        *[column for column in right.columns if column not in key_cols]
    )
    combined = left.unionByName(
        right.select(*key_cols, time_col, right_struct.alias("_fact")),
        allowMissingColumns=True,
    )
    is_left = F.col("_fact").isNull()
    running_window = (
        Window.partitionBy(SLICE_COLUMN, *key_cols)
        .orderBy(time_col, is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        overlapping_slices(combined, time_col, lookback_ms)
        .withColumn(output_col, F.last("_fact", ignorenulls=True).over(running_window))
        .where(is_left & ~F.col("is_lead_in"))
        .select(
            *left.columns,
            F.when(
                F.col(output_col)[time_col] > F.col(time_col) - lookback_ms,
                F.col(output_col),
            ).alias(output_col)
        )
    )
