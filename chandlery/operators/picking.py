"""Top-N selection and deduplication by key.

Spark plans a filter on `row_number` as a window group limit on both sides of the shuffle. Each map task therefore
shuffles only its local top rows, however many duplicates a key has.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions import ColumnOrName
from chandlery.functions.times import EPOCH


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Keep the first `n` rows per key, with a 1-based row number in the `place` column."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def first_per_key(
    df: DataFrame, key_cols: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. For best performance, list the most selective key column first."""
    return top_per_key(df, key_cols, order_by, 1).drop("place")


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[ColumnOrName],
    version_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep the latest row per key, ordering by `version_cols` descending with nulls last."""
    return first_per_key(
        df, key_cols, [F.desc_nulls_last(column) for column in version_cols]
    )


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Keep the first `n` rows of the whole DataFrame, with a 1-based row number in the `place` column."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime:
    """Return the maximum of a timestamp column, or the epoch if there are no rows."""
    return df.agg(F.max(column)).first()[0] or EPOCH
