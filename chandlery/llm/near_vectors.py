"""Near-duplicate detection for embeddings, using a pivot-permutation index.

Each vector's signature is the ordered list of its nearest pivots, and the vector is added to the posting lists of the
first few. Within a list, vectors whose signatures share enough pivots form candidate pairs, which are verified by
cosine similarity. Each pair is assigned to the lowest-numbered posting list containing both vectors, so it is counted
once. Identical vectors are deduplicated before indexing, long lists are split into tiles, and each tile returns only
link counts and spanning edges, so a group of duplicates is never expanded into all of its pairs.

A pivot's core is the set of vectors within half the threshold angle of it. By the triangle inequality they are all
linked to each other, so their links are counted without comparison. A large, dense cluster usually gets its own pivot.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm.batches import flat, to_list_array, to_matrix
from chandlery.llm.shuffles import join_skewed, checkpoint, store
from chandlery.llm.tiles import (
    TILE_KEY,
    find_roots,
    explode_to_tiles,
    assign_component_ids,
    label_components,
    plan_blocks,
    tile_sides,
)

_POSTING_KEY = ["dimension", "pivot"]
_SCORES_PER_BATCH = 1 << 21
# Upper bound on the rounding error of a single-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    For n distinct vectors, `pivots_per_root` * sqrt(n) pivots are sampled, capped at `max_pivot_cells` elements in
    total to bound the broadcast size. A vector's signature holds its `described_by` nearest pivots, and the vector is
    indexed under the first `posted_under` of them. Candidate pairs share a posting list and at least `min_shared`
    pivots. Posting lists are split into blocks of about `block_size` vectors.
    """

    pivots_per_root: float = 4.0
    max_pivot_cells: int = 1 << 23
    described_by: int = 24
    posted_under: int = 8
    min_shared: int = 5
    block_size: int = 512


def find_near_duplicate_vectors(
    vectors_df: DataFrame, threshold: float = 0.9, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row (`vec_id`, `embedding`).

    Two rows are linked if the index finds the pair and their double-precision cosine similarity is at least
    `threshold`. `n_links` counts a row's direct links, `component_id` is the minimum id in its connected component,
    and `kept` marks the row with that id.

    Vectors that are null, empty, all zeros, or contain a null or non-finite element have no links, and vectors of
    different dimensions are never linked. Repeated rows are duplicates of each other. A null id is the minimum only if
    the component has no other id. Other columns are ignored, and empty input produces empty output.
    """
    rows_df = store(_with_id_and_digest(vectors_df), "vectors")
    valid_df = rows_df.where(F.col("digest").isNotNull())
    distinct_df = store(
        valid_df.groupBy("digest").agg(
            F.min("row").alias("node"),
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        ),
        "distinct-vectors",
    )
    signatures_df = store(
        _assign_pivots(
            distinct_df, choose_pivots(distinct_df, threshold, index), threshold, index
        ),
        "permutations",
    )
    tile_links_df = checkpoint(
        _link_tiles(_build_tiles(signatures_df, index), threshold, index)
    )
    links_df = tile_links_df.union(checkpoint(_link_cores(signatures_df)))

    edges_df = (
        links_df.where(F.col("node") != F.col("anchor"))
        .select("node", "anchor")
        .toDF("a", "b")
    )
    link_counts_df = distinct_df.drop("vector").join(
        links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    components_df = assign_component_ids(link_counts_df, find_roots(edges_df))
    joined_df = join_skewed(
        valid_df.select("vec_id", "digest", "row"),
        components_df,
        ["digest"],
        "row",
        size="copies",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined_df.unionByName(
        rows_df.where(F.col("digest").isNull()).select("vec_id"),
        allowMissingColumns=True,
    ).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def choose_pivots(
    distinct_df: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Select unit-length pivots from a bounded sample, at least twice the threshold angle apart.

    With several pivots in one dense cluster, noise would determine the members' signatures and the index would miss
    their pairs.
    """
    num_vectors, max_dim = distinct_df.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample_size = max(
        1,
        min(
            math.ceil(index.pivots_per_root * math.sqrt(num_vectors)),
            index.max_pivot_cells // max_dim,
        ),
    )
    # Digests are uniformly distributed, so filtering on their hash downsamples the rows before the sort.
    sampled_df = distinct_df.where(
        F.pmod(
            F.xxhash64("digest"), F.lit(max(1, num_vectors // (2 * sample_size + 64)))
        )
        == 0
    )
    sample = _normalize_vectors(
        sampled_df.orderBy("digest")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"],
        max_dim,
    )
    pivots, num_pivots = np.empty_like(sample), 0
    for block in np.array_split(
        sample, len(sample) * len(sample) // _SCORES_PER_BATCH + 1
    ):
        num_previous = num_pivots
        for vector in block[
            (block @ pivots[:num_previous].T < 2 * threshold**2 - 1).all(axis=1)
        ]:
            if (pivots[num_previous:num_pivots] @ vector < 2 * threshold**2 - 1).all():
                pivots[num_pivots], num_pivots = vector, num_pivots + 1
    return pivots[:num_pivots]


def _with_id_and_digest(vectors_df: DataFrame) -> DataFrame:
    """Add a unique row id and a vector digest, which is null unless the vector is finite and non-zero."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    hashes = F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    digest = F.when(is_finite & F.exists(vector, lambda x: x != 0), hashes)
    return vectors_df.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("bigint").alias("vec_id"),
        digest.alias("digest"),
        F.col("embedding").alias("vector"),
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize the vectors and zero-pad them to `dim` dimensions."""
    values, offsets = flat(vectors)
    padded = np.zeros((len(vectors), dim))
    padded[np.arange(dim) < np.diff(offsets)[:, None]] = values
    padded = _rescale_vectors(padded)
    return (padded / np.linalg.norm(padded, axis=1, keepdims=True)).astype(np.float32)


def _assign_pivots(
    distinct_df: DataFrame, pivots: np.ndarray, threshold: float, index: PivotIndex
) -> DataFrame:
    """Add `nearest` (pivot ids, nearest first) and `core` (the nearest pivot's id if the vector is in its core)."""
    core_threshold = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    broadcast_pivots = distinct_df.sparkSession.sparkContext.broadcast(pivots)
    num_nearest = min(index.described_by, len(pivots))
    batch_size = max(1, _SCORES_PER_BATCH // max(pivots.shape))

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            distances = (
                -_normalize_vectors(
                    sub_batch["vector"], broadcast_pivots.value.shape[1]
                )
                @ broadcast_pivots.value.T
            )
            nearest = np.argpartition(distances, num_nearest - 1, axis=1)[
                :, :num_nearest
            ]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            nearest = np.take_along_axis(nearest, order, axis=1)
            core_ids = pa.array(
                nearest[:, 0], mask=-distances.min(axis=1) < core_threshold
            )
            yield sub_batch.append_column(
                "nearest", to_list_array(nearest, np.int32)
            ).append_column("core", core_ids)

    vectors_df = distinct_df.select("node", "copies", "vector")
    new_columns = {
        "nearest": F.lit(None).cast("array<int>"),
        "core": F.lit(None).cast("bigint"),
    }
    return vectors_df.mapInArrow(
        add_signatures, vectors_df.withColumns(new_columns).schema
    )


def _build_tiles(signatures_df: DataFrame, index: PivotIndex) -> DataFrame:
    postings_df = signatures_df.select(
        "*",
        F.size("vector").alias("dimension"),
        F.explode(F.slice("nearest", 1, index.posted_under)).alias("pivot"),
    )
    block_plan_df = plan_blocks(
        postings_df, _POSTING_KEY, "core", F.lit(1 / index.block_size), min_inner=0.5
    )
    return explode_to_tiles(
        join_skewed(postings_df, block_plan_df, _POSTING_KEY, "node", size="size"),
        "core",
    )


def _link_cores(signatures_df: DataFrame) -> DataFrame:
    """Derive the links within each core from its size, with the same output schema as `_link_tiles`."""
    join_keys = ["dimension", "core"]
    members_df = signatures_df.where(F.isnotnull("core")).select(
        "node", "copies", "core", F.size("vector").alias("dimension")
    )
    cores_df = members_df.groupBy(*join_keys).agg(
        F.min("node").alias("anchor"), F.sum("copies").alias("rows")
    )
    joined_df = join_skewed(
        members_df, checkpoint(cores_df), join_keys, "node", size="rows"
    )
    return joined_df.select(
        "node", "anchor", (F.col("rows") - F.col("copies")).alias("links")
    )


def _link_tiles(tiles_df: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Return, per tile, each linked node's count of linked rows and the minimum node in its connected component."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        rows, columns, pair_mask = tile_sides(tile)
        core_ids = tile["core"].fill_null(-1).to_numpy()
        pair_mask &= (core_ids[rows, None] != core_ids[columns]) | (
            core_ids[columns] < 0
        )
        pair_mask &= _find_candidate_pairs(
            to_matrix(tile["nearest"]), rows, columns, tile["pivot"][0].as_py(), index
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows, columns, pair_mask = (
            rows[row_mask],
            columns[column_mask],
            pair_mask[row_mask][:, column_mask],
        )

        vectors = _rescale_vectors(to_matrix(tile["vector"]))
        norms = np.linalg.norm(vectors, axis=1)
        pair_mask &= (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
            >= threshold
        )
        left, right = (
            side[indices]
            for side, indices in zip((rows, columns), np.nonzero(pair_mask))
        )
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        anchors = nodes[label_components(len(tile), left, right)]
        return pa.table(
            {"node": nodes, "anchor": anchors, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)

    return tiles_df.groupBy(*_POSTING_KEY, *TILE_KEY).applyInArrow(
        link_tile, "node bigint, anchor bigint, links bigint"
    )


def _find_candidate_pairs(
    nearest: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    pivot: int,
    index: PivotIndex,
) -> np.ndarray:
    """Return a mask of the pairs that share enough pivots and have no common posting list numbered below `pivot`."""
    pivot_ids, local_signatures = np.unique(nearest, return_inverse=True)

    def count_shared_pivots(
        signatures: np.ndarray, pivot_mask: np.ndarray
    ) -> np.ndarray:
        membership = np.zeros((len(pivot_ids), len(columns)), np.int16)
        membership[signatures[columns], np.arange(len(columns))[:, None]] = pivot_mask[
            signatures[columns]
        ]
        return sum(membership[pivots_at_rank] for pivots_at_rank in signatures[rows].T)

    has_min_shared = count_shared_pivots(
        local_signatures, np.ones(len(pivot_ids))
    ) >= min(index.min_shared, nearest.shape[1])
    return has_min_shared & (
        count_shared_pivots(
            local_signatures[:, : index.posted_under], pivot_ids < pivot
        )
        == 0
    )
