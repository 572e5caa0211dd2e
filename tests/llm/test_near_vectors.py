import numpy as np
import pytest

from chandlery.llm.corpus import read_table
from chandlery.llm.near_vectors import PivotIndex, find_near_duplicate_vectors
from chandlery.llm.queries import embedding_components
from tests.llm.support import (
    min_id_per_component,
    sorted_tuples,
    with_conflicting_columns,
)


def table(spark, rows, element_type: str = "double"):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), f"vec_id bigint, embedding array<{element_type}>"
        )
    )


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = min_id_per_component(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, adjacency[i].sum(), min_id, i == min_id) for i, min_id in components.items()
    ]


@pytest.mark.parametrize("dimension", [64, 256])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension):
    rng = np.random.default_rng(12)
    above, below = (
        normalize(rng.normal(size=(count, dimension))) for count in (1_500, 500)
    )
    vectors = np.vstack(
        [
            above,
            vectors_at_cosine(rng, above, 0.9001),
            below,
            vectors_at_cosine(rng, below, 0.8999),
        ]
    )
    actual_degrees = np.array(
        [
            row.n_links
            for row in sorted(
                find_near_duplicate_vectors(
                    table(spark, enumerate(vectors.tolist()))
                ).collect()
            )
        ]
    )
    expected_degrees = np.array([row[1] for row in brute_force_dedup(vectors)])
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.98 * expected_degrees.sum()


def test_large_clusters_spanning_tiles_count_each_edge_once(spark):
    rng = np.random.default_rng(13)
    centroids = normalize(rng.normal(size=(200, 32)))
    chain = [centroids[2:3]]
    while len(chain) < 20:
        chain.append(vectors_at_cosine(rng, chain[-1], 0.94))
    tight_cluster = vectors_at_cosine(rng, centroids[[3] * 300], 0.999)
    loose_cluster = vectors_at_cosine(rng, centroids[[0] * 300], 0.985)
    duplicates = centroids[[1] * 200]
    vectors = rng.permutation(
        np.vstack(
            [
                centroids,
                tight_cluster,
                loose_cluster,
                loose_cluster[:20],
                duplicates,
                3 * duplicates[:5],
                *chain,
            ]
        )
    )
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), index=PivotIndex(block_size=64)
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_dedup(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (22, [1.0, 1.0, 0.0]),
        *[(23, [-1.0, 0.0])] * 2,
    ]
    assert sorted_tuples(
        find_near_duplicate_vectors(
            table(spark, [*enumerate(invalid_vectors), *rows])
        ).collect()
    ) == sorted_tuples(
        [
            *[(i, 0, i, True) for i in (*range(len(invalid_vectors)), 22)],
            *[(i, 2, 20, i == 20) for i in (20, 21, None)],
            *[(23, 1, 23, True)] * 2,
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], "float")).collect() == []


def test_sample_embedding_components_match_brute_force(spark, data_dir):
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, data_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert sorted(
        map(tuple, embedding_components(spark, data_dir).collect())
    ) == brute_force_dedup(vectors)
