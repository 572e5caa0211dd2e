"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_key kept digest node row spans ids length offset sequence_id component_id keep_id score_ grade group count "
    "_salt _salts chunk document vector depth tree turns piece has_letter repeats"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 !!!",
    "\x00 null byte",
    "😀 naïve İstanbul ß ﻿  日本語",
    "a" * 70_000,
]


def make_documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts or (id, text) pairs, with extra columns to test name collisions."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pairs, "doc_id bigint, text string").coalesce(
            num_partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def min_id_per_component(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find(a), find(b)))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
