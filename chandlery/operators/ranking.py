"""Exact ranks and medians from a distributed sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import ColumnOrName
from chandlery.session import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by `order_by`, without moving all rows to a single partition.

    Rows are counted per range partition after sorting, and only one summary per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).select(
            "*",
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
    return sorted_df.select(*df.columns, (F.col("_id") + offset).alias(output_col))


def median_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    row_number_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact median of `value_col` per key. `df` must be numbered by key and value using `number_rows`.

    Row numbers are consecutive within a key, so the middle rows can be looked up directly.
    """
    midpoint = (F.min(row_number_col) + F.max(row_number_col)) / 2
    median_positions = (
        df.groupBy(*key_cols)
        .agg(F.sequence(F.floor(midpoint), F.ceil(midpoint)).alias("_middles"))
        .select(F.explode("_middles").alias(row_number_col))
    )
    return (
        df.join(median_positions, row_number_col, "left_semi")
        .groupBy(*key_cols)
        .agg(F.avg(value_col).alias(output_col))
    )
