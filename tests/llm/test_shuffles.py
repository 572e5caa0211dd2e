import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chandlery.llm import shuffles
from chandlery.llm.batches import WordCache, split_words
from chandlery.llm.tiles import find_roots, tile_pairs
from tests.llm.support import min_id_per_component, get_executed_plan, sorted_tuples


@pytest.fixture
def wide(spark):
    """Return a session that forces shuffle joins over many partitions and uses small Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    return session


def test_skewed_join_spreads_hot_key_across_partitions(wide):
    df = wide.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined_df = shuffles.join_skewed(
        df, df.groupBy("key").agg(F.count("*").alias("n")), ["key"], "id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2 * 30_000 / 16


@pytest.mark.parametrize("limit", [1, 100])
def test_filter_by_keys_respects_broadcast_limit_and_returns_same_rows(
    wide, monkeypatch, limit
):
    monkeypatch.setattr(shuffles, "BROADCAST_ROWS", limit)
    df, keys_df = (
        wide.createDataFrame(list(zip(ids, ids)), "id int, ID_ int")
        for ids in ([1, 2, None], [2, 2, None])
    )
    filtered_df = shuffles.filter_by_keys(df, keys_df, {"id": F.col("id")})
    assert ("Broadcast" in get_executed_plan(filtered_df)) == (limit > 3)
    assert sorted_tuples(filtered_df.collect()) == [(2, 2), (None, None)]


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(20)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(100)]
    roots_df = find_roots(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task=30
    )
    assert dict(roots_df.collect()) == {
        node: root
        for node, root in min_id_per_component(range(150), edges).items()
        if node != root
    }


def test_tile_pairs_yields_each_pair_once_in_bounded_batches():
    members = (
        [(7, 0, 0, 0)] * 3
        + [(7, 0, 1, 0)] * 2
        + [(7, 0, 1, 1)] * 2
        + [(8, 0, 1, 1), (9, 0, 0, 0)]
    )
    tiles = pa.table(
        list(zip(*members)), ["list", "row_block", "column_block", "block"]
    )
    batches = list(tile_pairs(tiles, ["list"], limit=2))
    assert np.hstack(batches).T.tolist() == [
        [0, 1],
        [0, 2],
        [1, 2],
        [3, 5],
        [3, 6],
        [4, 5],
        [4, 6],
    ]
    assert max(batch.shape[1] for batch in batches) <= 3


def test_word_cache_resets_when_full():
    cache, cache_misses = WordCache(max_words=2), []

    def encode(words: list[str]) -> list[list[int]]:
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    for texts in (["a bc a"], ["", "bc d"], ["a"]):
        assert cache.ids_of(split_words(pa.array(texts)), encode).to_pylist() == [
            list(t.replace(" ", "").encode()) for t in texts
        ]
    assert cache_misses == ["a", "bc", "d", "a"]
