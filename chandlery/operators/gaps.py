"""Gap detection for time series that should have a row every minute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.functions.times import DAY, MINUTE, floor_to_period


def find_minute_gaps(
    df: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Return `start_ms` and exclusive `end_ms` for each run of missing minutes between a key's first and last row.

    Rows are first aggregated to a set of at most 1440 minutes per day, which yields the intraday gaps. Only the
    first and last minute of each day are passed to the window that finds gaps between days.
    """
    daily_minutes = df.groupBy(*key_cols, floor_to_period(time_col, DAY)).agg(
        F.sort_array(F.collect_set(floor_to_period(time_col, MINUTE))).alias("minutes")
    )
    intraday = daily_minutes.select(
        *key_cols, "minutes", F.posexplode_outer("minutes").alias("index", "present_ms")
    ).select(
        *key_cols, "present_ms", F.get("minutes", F.col("index") + 1).alias("end_ms")
    )
    cross_day = daily_minutes.select(
        *key_cols,
        F.array_max("minutes").alias("present_ms"),
        F.array_min("minutes").alias("first_ms")
    ).select(
        *key_cols,
        "present_ms",
        F.lead("first_ms")
        .over(Window.partitionBy(*key_cols).orderBy("first_ms"))
        .alias("end_ms")
    )
    return (
        intraday.unionByName(cross_day)
        .select(*key_cols, (F.col("present_ms") + MINUTE).alias("start_ms"), "end_ms")
        .where(F.col("end_ms") > F.col("start_ms"))
    )
