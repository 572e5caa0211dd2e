"""Pairwise comparison in inverted lists of any length, using bounded tiles that emit spanning edges, not all pairs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.batches import lengths_to_offsets, split_ranges_by_weight
from chandlery.llm.shuffles import join_skewed, checkpoint
from chandlery.operators.components import component_roots

TILE_KEY = ["row_block", "column_block"]


def plan_blocks(
    postings: DataFrame,
    list_key: Sequence[str],
    group_col: str,
    weight: Column,
    min_inner: float = 0.0,
) -> DataFrame:
    """Return the unit-weight block counts, `size` and total `weight` of each list that needs comparisons.

    Members with the same non-null `group_col` don't need to be compared. If the weight of a list's `largest` group
    exceeds `min_inner`, that group gets `inner_blocks`, which are never compared with each other. All other members
    share the `outer_blocks`.
    """
    inner_weight = F.when(
        F.isnotnull(group_col) & (F.col("weight") > min_inner), F.col("weight")
    )
    return checkpoint(
        postings.groupBy(*list_key, group_col)
        .agg(F.sum(weight).alias("weight"), F.count("*").alias("size"))
        .groupBy(*list_key)
        .agg(
            F.max_by(group_col, inner_weight).alias("largest"),
            F.ceil(F.zeroifnull(F.max(inner_weight))).alias("inner_blocks"),
            F.ceil(F.sum("weight") - F.zeroifnull(F.max(inner_weight))).alias(
                "outer_blocks"
            ),
            *[F.sum(name).alias(name) for name in ("weight", "size")],
        )
        .where(F.col("outer_blocks") > 0)
    )


def explode_to_tiles(members: DataFrame, group_col: str) -> DataFrame:
    """Hash each `node` to a `block` and replicate it to that block's tiles. Requires the `plan_blocks` columns."""
    is_inner = F.col(group_col) == F.col("largest")
    outer = F.col("outer_blocks")
    inner = F.col("inner_blocks")
    block = F.when(is_inner, outer + F.pmod(F.hash("node"), inner)).otherwise(
        F.pmod(F.hash("node"), outer)
    )
    return (
        members.withColumn("block", block)
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_inner, outer).otherwise(outer + inner) - 1
                )
            ),
        )
        .withColumns(
            {
                "row_block": F.least("block", "partner"),
                "column_block": F.greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's row indices, its column indices, and a mask selecting each pair of distinct members once."""
    block = tile["block"].to_numpy()
    row_block, column_block = (tile[name][0].as_py() for name in TILE_KEY)
    rows = np.flatnonzero(block == row_block)
    columns = np.flatnonzero(block == column_block)
    return rows, columns, (rows[:, None] < columns) | (row_block != column_block)


def tile_pairs(
    tiles: pa.Table, list_key: Sequence[str], limit: int = 1 << 14
) -> Iterator[np.ndarray]:
    """Yield candidate pairs as two-row index arrays of about `limit` pairs. Input must be sorted by tile and block."""
    keys = np.stack([tiles[name].to_numpy() for name in (*list_key, *TILE_KEY)])
    is_start = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
    starts = np.flatnonzero(is_start)
    tile = np.cumsum(is_start) - 1
    is_row = tiles["block"].to_numpy() == keys[-2]
    index = np.arange(len(tiles))
    first = np.where(
        keys[-2] == keys[-1],
        index + 1,
        (starts + np.add.reduceat(is_row, starts, dtype=int))[tile],
    )
    counts = (np.append(starts[1:], len(tiles))[tile] - first) * is_row
    for start, end in split_ranges_by_weight(counts, limit):
        left = np.repeat(index[start:end], counts[start:end])
        yield np.stack(
            [
                left,
                first[left]
                + np.arange(len(left))
                - lengths_to_offsets(counts[start:end])[left - start],
            ]
        )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given edges from `left` to `right`."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def find_roots(edges: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Compute the `component_roots` of a materialized edge list (`a`, `b`).

    Each task first acts as a combiner, contracting its own edges into star graphs in bounded batches. The subsequent
    joins then only have to merge components that span tasks.
    """

    def contract_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            [col.to_numpy() for col in pa.Table.from_batches(buffer)],
            return_inverse=True,
        )
        return pa.record_batch(
            {"a": nodes, "b": nodes[label_components(len(nodes), *endpoints)]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield contract_to_stars(buffer)

    num_partitions = edges.count() // edges_per_task + 2
    contracted = edges.coalesce(num_partitions).mapInArrow(
        contract_partition, "a bigint, b bigint"
    )
    return component_roots(contracted, checkpoint).coalesce(num_partitions)


def assign_component_ids(classes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `component_id` to `classes`: the minimum `least_id` among rows whose `node` has the same root."""
    members = checkpoint(
        classes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    components = members.groupBy("root").agg(
        F.min("least_id").alias("component_id"), F.count("*").alias("members")
    )
    labelled = join_skewed(
        members,
        checkpoint(components.where("members > 1")),
        ["root"],
        "node",
        "left",
        size="members",
    )
    return checkpoint(
        labelled.withColumn("component_id", F.least("component_id", "least_id")).drop(
            "root", "members"
        )
    )
