"""Joins and intermediate tables that tolerate heavy skew, such as one key holding a third of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chandlery.session import materialize, new_scratch_path

ROWS_PER_TASK = 50_000
BROADCAST_ROWS = 250_000
MAX_HOT_KEYS = 1_024
ROWS_PER_SALT = 128
MAX_SALTS = 1_024


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet in shared scratch storage. Unlike a checkpoint, this supports column pruning."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.option("parquet.block.size", 16 << 20).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in shared storage, coalescing small results so each downstream task reads several files."""
    metrics = Observation()
    materialized = materialize(rows.observe(metrics, F.count("*").alias("rows")))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return materialized.coalesce(max(parallelism, metrics.get["rows"] // ROWS_PER_TASK))


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Mapping[str, Column], how: str = "left_semi"
) -> DataFrame:
    """Return the `rows` with (or, for "left_anti", without) a null-safe match in `keys`.

    `on` maps fixed-width columns of `keys` to expressions over `rows`. The keys are counted first: a small set is
    broadcast to avoid shuffling wide rows, and a large set uses a sort-merge join.
    """
    keys = keys.select(*on)
    lookup = (
        F.broadcast(keys)
        if keys.count() <= BROADCAST_ROWS
        else keys.distinct().hint("merge")
    )
    lookup = lookup.toDF(*[_unique_name(name, rows.columns) for name in on])
    return rows.join(
        lookup,
        [
            value.eqNullSafe(F.col(name))
            for name, value in zip(lookup.columns, on.values())
        ],
        how,
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join `rows` to `lookup`, which has one row per key, salting hot keys in proportion to their row counts.

    Only hot keys are replicated in `lookup`, and the list of at most `MAX_HOT_KEYS` hot keys is broadcast. Any other
    key holds less than 1 / `MAX_HOT_KEYS` of the rows. Rows are counted by key first, unless `size` names a column of
    `lookup` with that count. The side that provides the counts is read twice, so it should be materialized.
    """
    salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
        "_salts"
    )
    counts = (
        lookup.select(*key, F.col(size).alias("count"))
        if size
        else rows.groupBy(*key).count()
    )
    frequent_keys = counts.where(F.col("count") > ROWS_PER_SALT)
    hot_keys = F.broadcast(
        frequent_keys.orderBy(F.desc("count"), *key)
        .limit(MAX_HOT_KEYS)
        .select(*key, salts)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, list(key), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated = lookup.join(hot_keys, list(key), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*key, "_salt"], how)
        .drop("_salt")
    )


def _unique_name(name: str, existing_names: Sequence[str]) -> str:
    lowercase_names = {column.lower() for column in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name
