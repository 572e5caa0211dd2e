import random
import re
from itertools import combinations

import pytest

from chandlery.llm.corpus import read_table
from chandlery.llm.near_copies import SimilarityConfig, find_near_duplicates
from chandlery.llm.queries import near_duplicate_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    min_id_per_component,
    random_text,
    sorted_tuples,
)


def reference_shingles(text: str | None) -> frozenset:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return frozenset(
        " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_dedup(texts: dict) -> list[tuple]:
    shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(
            sorted(shingles.items(), key=lambda item: len(item[1])), 2
        )
        if x and 4 * len(x) >= 3 * len(y) and 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    return sorted(
        (i, len(shingles[i]), min_id, i == min_id)
        for i, min_id in min_id_per_component(shingles, edges).items()
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def make_edge_case_corpus() -> list[str | None]:
    """Build a corpus with a loose cluster, an edit chain, a shared prefix, threshold boundary pairs and edge cases."""
    rng = random.Random(10)
    base_text = random_text(rng, 120)
    shared_prefix = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(300)]
    chain = [random_text(rng, 100)]
    while len(chain) < 30:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts += [
        *chain,
        *[f"{shared_prefix} {random_text(rng, rng.randint(5, 40))}" for _ in range(80)],
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    for prefix_length in (33, 34):
        words = random_text(rng, 44).split()
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few  Words\there",
        "few words here",
        "few words",
    ]
    texts += ["É", "é", "a a a a a a a", "a a a a a"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_size=24, block_shingles=1 << 16)],
)
def test_components_match_brute_force(spark, similarity):
    texts = make_edge_case_corpus()
    actual = find_near_duplicates(make_documents(spark, texts), similarity).collect()
    assert sorted(row[:4] for row in actual) == brute_force_dedup(
        dict(enumerate(texts))
    )


def test_sample_document_components_match_brute_force(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        map(tuple, near_duplicate_components(spark, data_dir).collect())
    ) == brute_force_dedup(texts)


def test_handles_null_and_duplicate_ids(spark):
    text = random_text(random.Random(11), 50)
    rows = [
        (None, text),
        (7, f"{text} more"),
        (7, f"{text} more"),
        (7, "other"),
        (9, f"{text} else"),
        (None, "alone"),
    ]
    actual = (
        find_near_duplicates(make_documents(spark, rows))
        .select("doc_id", "component_id", "kept")
        .collect()
    )
    assert sorted_tuples(actual) == [
        *[(7, 7, True)] * 3,
        (9, 7, False),
        (None, 7, False),
        (None, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_match_threshold_is_derived_from_miss_rate():
    assert (
        SimilarityConfig(percent=50, coordinates=10, miss_rate=0.011).min_matches == 2
    )
    assert SimilarityConfig(percent=100).prefix_length == 1
