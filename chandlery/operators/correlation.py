"""Pairwise Pearson correlation of short series within a group, computed in tiles.

Input DataFrames have one row per series, with `group`, `name`, the array `values` and `group_size`, the number of
series in the group. Each group is hashed into blocks of about `block_size` series, and the unit of work is a tile
(a pair of blocks). Larger groups therefore produce more tiles rather than larger ones.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.operators import tile_links
from chandlery.operators.components import component_roots
from chandlery.operators.joins import join_salted
from chandlery.session import materialize

_TILE_KEY = ["group", "row_block", "column_block"]

# Pickle the module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(tile_links)


def correlation_matrix(
    series: DataFrame, max_length: int, block_size: int = 250
) -> DataFrame:
    """Compute each group's full correlation matrix as rows of `name_a`, `name_b`, `length` and `correlation`.

    Series in a group must have equal length and no missing values. They are normalised to unit vectors first, so each
    cell is one dot product. This is unrolled to `max_length` terms because Spark generates code for plain arithmetic
    but interprets higher-order array functions. A longer series raises an error, and a constant series yields null.
    """
    length_error = F.raise_error(f"a series is longer than {max_length} values")
    validated = series.withColumn(
        "values",
        F.when(F.size("values") > max_length, length_error).otherwise(F.col("values")),
    )
    blocks = _with_blocks(_to_unit_length(validated), block_size)
    rows = blocks.select("group", "block", "other_block", "name", "values").toDF(
        *_TILE_KEY, "name_a", "a"
    )
    columns = blocks.select("group", "other_block", "block", "name", "values", "length")
    cells = _repartition_tiles(rows).join(
        _repartition_tiles(columns.toDF(*_TILE_KEY, "name_b", "b", "length")), _TILE_KEY
    )
    first_term, *other_terms = (
        F.expr(f"get(a, {index}) * get(b, {index})") for index in range(max_length)
    )
    # Clamp to [-1, 1], as floating-point error can push the dot product of unit vectors slightly out of range.
    return cells.withColumn(
        "product", sum(map(F.zeroifnull, other_terms), first_term)
    ).select(
        "group",
        "name_a",
        "name_b",
        "length",
        F.expr("product / greatest(abs(product), 1) AS correlation"),
    )


def cluster_by_correlation(
    series: DataFrame, threshold: float, min_overlap: int, block_size: int = 1_000
) -> DataFrame:
    """Cluster series into connected components, returning `root`, `cluster_size` and `link_count` for each series.

    Two series are linked if their correlation is at least `threshold`. Values may be null: correlations use
    pairwise-complete observations and require at least `min_overlap` of them. Each tile returns one row per series
    rather than one per link, so a large, dense cluster is never expanded into all of its pairs.
    """
    tiled = _with_blocks(series, block_size).withColumns(
        {
            "row_block": F.least("block", "other_block"),
            "column_block": F.greatest("block", "other_block"),
        }
    )
    tile_components = materialize(
        _repartition_tiles(tiled.select(*_TILE_KEY, "block", "name", "values"))
        .groupBy(*_TILE_KEY)
        .applyInPandas(
            tile_links.make_tile_linker(threshold, min_overlap),
            "group string, name string, anchor string, link_count bigint",
        )
    )
    edges = tile_components.select(
        F.struct("group", "name").alias("a"),
        F.struct("group", F.col("anchor").alias("name")).alias("b"),
    )
    roots = component_roots(edges).select("node.*", F.col("root.name").alias("root"))
    cluster_sizes = roots.groupBy("group", "root").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = (
        tile_components.groupBy("group", "name")
        .agg(F.sum("link_count").alias("link_count"))
        .join(roots, ["group", "name"], "left")
        .withColumn("root", F.coalesce("root", "name"))
    )
    return join_salted(
        members, cluster_sizes, ["group", "root"], "name", how="left"
    ).fillna({"cluster_size": 1})


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _to_unit_length(series: DataFrame) -> DataFrame:
    has_variance = F.array_min("values") < F.array_max("values")
    return (
        series.withColumn("length", F.size("values").cast("bigint"))
        .withColumn("mean", F.try_divide(_array_sum(F.col("values")), "length"))
        .withColumn(
            "values",
            F.when(
                has_variance, F.transform("values", lambda value: value - F.col("mean"))
            ),
        )
        .withColumn(
            "norm",
            F.sqrt(_array_sum(F.transform("values", lambda value: value * value))),
        )
        .withColumn(
            "values", F.transform("values", lambda value: F.try_divide(value, "norm"))
        )
    )


def _with_blocks(series: DataFrame, block_size: int) -> DataFrame:
    """Hash each series to a `block` and replicate it for every `other_block` in its group."""
    block_count = F.ceil(F.col("group_size") / block_size)
    return series.select(
        "*",
        F.pmod(F.xxhash64("name"), block_count).alias("block"),
        F.explode(F.sequence(F.lit(0), block_count - 1)).alias("other_block"),
    )


def _repartition_tiles(df: DataFrame) -> DataFrame:
    """Repartition by tile with a fixed partition count, so AQE doesn't coalesce the small but CPU-heavy tiles."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_TILE_KEY
    )
