"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each distinct shingle set is added to the posting list of every (coordinate, value) in its signature. Two sets form a
candidate pair if they collide in at least `min_matches` lists, and are linked if their exact Jaccard similarity meets
the threshold.

- Prefix filtering: a candidate pair must share a list that is among the `coordinates - min_matches + 1` shortest of
  both sets. Only those lists are joined, so long boilerplate lists are rarely read, and a set whose prefix contains
  only singleton lists is pruned immediately.
- Early termination: the remaining lists are merged in batches, and a pair is dropped once it can't reach `min_matches`.
- Clustering: each set is first compared with the heads of its lists, which connects a near-duplicate cluster in one or
  two comparisons per member. All pairs still in different components are then checked in tiles of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.batches import (
    flat,
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    releasing_memory,
    slice_batches,
)
from chandlery.llm.corpus import TEXT_KEY, doc_id, text_key, text_or_empty
from chandlery.llm.shingles import shingle_sets, minhash_signatures
from chandlery.llm.shuffles import filter_by_keys, join_skewed, checkpoint, store
from chandlery.llm.tiles import (
    TILE_KEY,
    find_roots,
    explode_to_tiles,
    assign_component_ids,
    plan_blocks,
    tile_pairs,
)

_POSTING_KEY = ["coordinate", "value"]
_LISTS_PER_MERGE = 16
_BLOCKS_PER_BUCKET = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Sets of `shingle_words`-word shingles are linked if their Jaccard similarity is at least `percent`. A pair exactly
    at the threshold fails the collision filter with probability at most `miss_rate`, and more similar pairs far less
    often. Posting lists are split into blocks of up to roughly `block_size` sets and `block_shingles` shingles.
    """

    percent: int = 75
    shingle_words: int = 5
    coordinates: int = 96
    miss_rate: float = 1e-4
    block_size: int = 256
    block_shingles: int = 1 << 19

    @property
    def min_matches(self) -> int:
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    @property
    def prefix_length(self) -> int:
        return self.coordinates - self.min_matches + 1


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `text_key` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and the row with that id is kept. Text that is null
    or has no words has no shingles and is never linked. Identical rows are treated as duplicates, and a null id is
    chosen only if the component has no other id. Other columns are ignored, and empty input gives empty output.
    Texts are processed in full, regardless of length.
    """
    texts = docs.select(doc_id(), text_key(), text_or_empty())
    sketches = store(
        _compute_sketches(texts, config).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "signatures",
    )
    non_empty = sketches.where(F.col("n_shingles") > 0)
    representative = F.min(
        F.struct(
            F.col("row").alias("node"), "doc_id", TEXT_KEY, "n_shingles", "signature"
        )
    ).alias("first")
    grouped = non_empty.groupBy("digest").agg(
        representative, F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
    )
    distinct_sets = store(
        grouped.select("digest", "least_id", "copies", "first.*"), "shingle-classes"
    )

    prefixes = store(
        _prefixes(distinct_sets.drop("digest", "least_id", "copies"), config),
        "prefixes",
    )
    sets = checkpoint(_recompute_shingle_sets(texts, prefixes, config))
    roots = find_roots(checkpoint(_links_to_heads(prefixes, sets, config)))
    candidates = _count_collisions(
        _build_unresolved_tiles(prefixes, roots, config), config
    )
    roots = find_roots(
        checkpoint(_verify_candidates(candidates, sets, config).union(roots))
    )

    components = assign_component_ids(
        distinct_sets.select("digest", "node", "least_id", "copies"), roots
    )
    columns = ["doc_id", "n_shingles", TEXT_KEY]
    joined = join_skewed(
        non_empty.select(*columns, "digest", "row"),
        components,
        ["digest"],
        "row",
        size="copies",
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return joined.unionByName(
        sketches.where(F.col("n_shingles") == 0).select(*columns),
        allowMissingColumns=True,
    ).select(
        "doc_id",
        "n_shingles",
        component_id,
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        TEXT_KEY,
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with the size, 128-bit digest and MinHash signature of its shingle set."""

    @releasing_memory
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = shingle_sets(batch["text"], config.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    TEXT_KEY: batch[TEXT_KEY],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "signature": to_list_array(
                        minhash_signatures(sets, config.coordinates), np.int64
                    ),
                }
            )

    schema = f"doc_id bigint, {TEXT_KEY} bigint, n_shingles bigint, digest binary, signature array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _prefixes(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return nodes that may have candidates, each with a `prefix` of its shortest lists, sorted, excluding singletons.

    A posting list's `head` is its smallest node. Singleton lists are counted per head, which gives the number of
    prefix slots they occupy for each node without shuffling all postings a second time.
    """
    posting_lists = store(
        nodes.select("node", F.posexplode("signature").alias(*_POSTING_KEY))
        .groupBy(*_POSTING_KEY)
        .agg(F.count("*").alias("size"), F.min("node").alias("head"))
        .groupBy(
            "head",
            *[
                F.when(F.col("size") > 1, F.col(name)).alias(name)
                for name in _POSTING_KEY
            ],
        )
        .agg(F.sum("size").alias("size")),
        "list-sizes",
    )
    singleton_counts = posting_lists.where(F.isnull("value")).select(
        F.col("head").alias("node"), F.col("size").alias("alone")
    )
    free_slots = (config.prefix_length - F.zeroifnull("alone")).cast("int")
    eligible_nodes = checkpoint(
        nodes.join(singleton_counts, "node", "left")
        .where(free_slots > 0)
        .withColumn("room", free_slots)
        .drop("alone")
    )
    postings = eligible_nodes.select(
        "node", F.posexplode("signature").alias(*_POSTING_KEY)
    )
    sorted_lists = (
        join_skewed(
            postings,
            posting_lists.where(F.isnotnull("value")),
            _POSTING_KEY,
            "node",
            size="size",
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", *_POSTING_KEY, "head"))).alias(
                "lists"
            )
        )
    )
    return (
        eligible_nodes.join(sorted_lists, "node")
        .withColumn("prefix", F.slice("lists", 1, F.col("room")))
        .drop("lists", "room")
    )


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute `shingles` for `nodes`, since storing them for every document would take more space than the corpus."""

    @releasing_memory
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = shingle_sets(batch["text"], config.shingle_words)
            yield batch.drop_columns("text").append_column(
                "shingles", to_list_array(sets, np.int64)
            )

    join_key = F.struct("doc_id", TEXT_KEY).alias("source")
    matched = filter_by_keys(
        texts, nodes, {name: F.col(name) for name in ("doc_id", TEXT_KEY)}
    ).select(join_key, "text")
    node_texts = (
        nodes.select(join_key, "node", "signature")
        .join(matched.dropDuplicates(["source"]), "source")
        .drop("source")
    )
    return node_texts.mapInArrow(
        shingle_batches, "node bigint, signature array<bigint>, shingles array<bigint>"
    )


def _links_to_heads(
    prefixes: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each node to the smallest and the most frequent head of its prefix lists."""
    other_heads = F.array_remove("prefix.head", F.col("node"))

    def with_count(head: Column) -> Column:
        return F.struct(
            F.size(F.filter(other_heads, lambda other: other == head)),
            head.alias("head"),
        )

    most_frequent_head = F.array_max(
        F.transform(F.array_distinct(other_heads), with_count)
    )["head"]
    candidate_head = F.explode(
        F.array_distinct(F.array(F.array_min(other_heads), most_frequent_head))
    ).alias("head")
    candidates = prefixes.where(F.size(other_heads) > 0).select("node", candidate_head)
    pairs = join_skewed(
        candidates,
        sets.toDF("head", "head_signature", "head_shingles"),
        ["head"],
        "node",
    ).join(sets, "node")
    match_count = F.size(
        F.filter(
            F.zip_with("signature", "head_signature", lambda a, b: a == b),
            lambda is_match: is_match,
        )
    )
    overlap = F.size(F.array_intersect("shingles", "head_shingles")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("head_shingles")
    is_similar = (match_count >= config.min_matches) & (
        (100 + config.percent) * overlap >= config.percent * total_size
    )
    return pairs.where(is_similar).select(
        F.col("node").alias("a"), F.col("head").alias("b")
    )


def _build_unresolved_tiles(
    prefixes: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles for the prefix lists that span more than one component.

    Most tiles are tiny, so they are hashed into buckets (the `bundle` column) that tasks process one at a time.
    """
    labelled = prefixes.join(roots, "node", "left").withColumn(
        "component", F.coalesce("root", "node")
    )
    postings = checkpoint(
        labelled.select("node", "component", "n_shingles", "prefix")
    ).select("node", "component", "n_shingles", F.inline("prefix"))
    weight = F.greatest(
        F.lit(1 / config.block_size), F.col("n_shingles") / config.block_shingles
    )
    block_plan = plan_blocks(postings, _POSTING_KEY, "component", weight)
    total_blocks = block_plan.agg(
        F.zeroifnull(F.sum(F.col("weight") * F.col("outer_blocks")))
    ).first()[0]
    bucket = F.pmod(
        F.xxhash64(*_POSTING_KEY, *TILE_KEY),
        F.lit(int(total_blocks) // _BLOCKS_PER_BUCKET + 1),
    ).alias("bundle")
    members = join_skewed(
        postings.drop("size", "head"), block_plan, _POSTING_KEY, "node", size="size"
    ).join(
        prefixes.select("node", "signature", F.col("prefix.coordinate").alias("order")),
        "node",
    )
    earlier_coords = F.slice(
        "order", 1, F.array_position("order", F.col("coordinate")).cast("int") - 1
    ).alias("earlier")
    return explode_to_tiles(members, "component").select(
        bucket,
        *_POSTING_KEY,
        *TILE_KEY,
        "block",
        "node",
        "component",
        "n_shingles",
        "signature",
        earlier_coords,
    )


def _count_collisions(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each tile's nodes that belong to a candidate pair. One node of each pair lists the other in `partners`."""

    def find_candidates(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [(name, "ascending") for name in (*_POSTING_KEY, *TILE_KEY, "block")]
        )
        components = bucket["component"].to_numpy()
        sizes = bucket["n_shingles"].to_numpy()
        signatures, (coordinates, offsets) = to_matrix(bucket["signature"]), flat(
            bucket["earlier"]
        )
        is_earlier = np.zeros(signatures.shape, bool)
        is_earlier[np.repeat(np.arange(len(bucket)), np.diff(offsets)), coordinates] = (
            True
        )

        candidate_pairs = []
        for pairs in tile_pairs(bucket, _POSTING_KEY):
            is_eligible = 100 * sizes[pairs].min(axis=0) >= config.percent * sizes[
                pairs
            ].max(axis=0)
            is_eligible &= components[pairs[0]] != components[pairs[1]]
            candidate_pairs.append(
                _filter_pairs_by_collisions(
                    pairs[:, is_eligible], signatures, is_earlier, config.min_matches
                )
            )
        left, right = np.hstack(candidate_pairs)
        paired_rows = np.union1d(left, right)
        partner_offsets = lengths_to_offsets(
            np.bincount(left, minlength=len(bucket))[paired_rows]
        )
        partners = pa.ListArray.from_arrays(
            partner_offsets, bucket["node"].to_numpy()[right]
        )
        return (
            bucket.select([*_POSTING_KEY, *TILE_KEY, "node", "component"])
            .take(paired_rows)
            .append_column("partners", partners)
        )

    output_template = tiles.select(
        *_POSTING_KEY,
        *TILE_KEY,
        "node",
        "component",
        F.lit(None).cast("array<bigint>").alias("partners"),
    )
    return tiles.groupBy("bundle").applyInArrow(find_candidates, output_template.schema)


def _filter_pairs_by_collisions(
    pairs: np.ndarray, signatures: np.ndarray, is_earlier: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return pairs with at least `min_matches` collisions, skipping those handled by an earlier prefix list."""
    mismatch_budget = np.full(pairs.shape[1], signatures.shape[1] - min_matches)
    for start in range(0, signatures.shape[1], _LISTS_PER_MERGE):
        (left, right), coord_slice = pairs, slice(start, start + _LISTS_PER_MERGE)
        collisions = signatures[left, coord_slice] == signatures[right, coord_slice]
        mismatch_budget -= np.count_nonzero(~collisions, axis=1)
        keep_mask = (mismatch_budget >= 0) & ~(
            collisions & is_earlier[left, coord_slice]
        ).any(axis=1)
        pairs = pairs[:, keep_mask]
        mismatch_budget = mismatch_budget[keep_mask]
    return pairs


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return component edges for candidates that pass the exact Jaccard check, skipping already connected pairs."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        (shingles, offsets), initial_components = (
            flat(tile["shingles"]),
            tile["component"].to_numpy(),
        )
        vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
        row_shingles = np.split(shingle_ids, offsets[1:-1])
        components = initial_components.copy()
        partner_nodes, partner_offsets = flat(tile["partners"])
        for left, partners in enumerate(
            np.split(
                np.searchsorted(tile["node"].to_numpy(), partner_nodes),
                partner_offsets[1:-1],
            )
        ):
            in_left = np.zeros(len(vocabulary), bool)
            in_left[row_shingles[left]] = True
            for right in (
                right for right in partners if components[right] != components[left]
            ):
                overlap = np.count_nonzero(in_left[row_shingles[right]])
                total_size = len(row_shingles[left]) + len(row_shingles[right])
                if (100 + config.percent) * overlap >= config.percent * total_size:
                    min_component, max_component = sorted(components[[left, right]])
                    components[components == max_component] = min_component
        return pa.table({"a": initial_components, "b": components}).filter(
            initial_components != components
        )

    members = candidates.join(sets.drop("signature"), "node")
    return members.groupBy(*_POSTING_KEY, *TILE_KEY).applyInArrow(
        verify_tile, "a bigint, b bigint"
    )
