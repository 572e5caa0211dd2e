import hashlib
from collections import defaultdict
from dataclasses import replace

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from chandlery.llm import exact_copies
from chandlery.llm.corpus import read_table
from chandlery.llm.exact_copies import find_exact_duplicates, index_history, sha256
from chandlery.llm.perfect_hash import PerfectHash
from chandlery.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, sorted_tuples

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def length_digest(text):
    """Hash only the text length, forcing collisions between texts of equal length."""
    return sha256(F.length(text).cast("string"))


def reference_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    ranked = [
        sorted(ids, key=lambda i: (i is not None, i or 0), reverse=True)
        for ids in groups.values()
    ]
    return sorted_tuples(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("count", [1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = np.random.default_rng(9).integers(0, 2**64, (count, 4), np.uint64)
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.slots(keys + np.uint64(1)).max() < count
    assert 8 * len(perfect_hash.bits) <= 3 * count + 512


@pytest.mark.parametrize("digest", [sha256, length_digest])
def test_groups_byte_identical_texts_regardless_of_hash_collisions(spark, digest):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a",
        "A",
        "a ",
        "é",
        "é",
        *[f"text {i % 40}" for i in range(100)],
        *["hot"] * 400,
    ]
    rows = [*enumerate(texts), (None, "a"), (None, "nameless"), (3, "same id")]
    rows += [(900, "twice"), (900, "twice"), (-5, "low")]
    actual = find_exact_duplicates(make_documents(spark, rows), digest=digest)
    assert sorted_tuples(actual.select(RESULT_COLUMNS).collect()) == reference_groups(
        rows
    )


def test_deduplicates_against_stored_history_and_within_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_copies, "PROBES_PER_GROUP", 1)
    history = index_history(
        make_documents(spark, [(1, "seen"), (2, "seen"), (3, "lost text")]),
        length_digest,
    )
    history.shards.write.parquet(str(tmp_path / "index"))
    stored = replace(
        history,
        docs=history.docs.where("doc_id < 3"),
        shards=spark.read.parquet(str(tmp_path / "index")),
    )
    unique_rows = [(100 + i, "x" * (20 + i)) for i in range(40)]
    new_docs = make_documents(
        spark,
        [
            (10, "seen"),
            (11, "four"),
            (12, "four"),
            (13, "new"),
            (14, "lost text"),
            *unique_rows,
        ],
    )
    actual = find_exact_duplicates(new_docs, stored, length_digest).select(
        *RESULT_COLUMNS, "in_history"
    )
    assert sorted(map(tuple, actual.collect())) == [
        (10, 2, 1, False, True),
        (11, 12, 2, False, False),
        (12, 12, 2, True, False),
        *[(doc_id, doc_id, 1, True, False) for doc_id in (13, 14, *range(100, 140))],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []


def test_groups_sample_documents_by_text(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = exact_duplicate_groups(spark, data_dir).collect()
    assert sorted_tuples(row[:4] for row in rows) == reference_groups(texts.items())
    assert all(
        row.text_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in rows
    )
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        assert sorted_tuples(rows) == sorted_tuples(
            connection.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall()
        )
