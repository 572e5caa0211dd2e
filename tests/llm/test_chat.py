"""Tests for conversation path selection and formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from chandlery.llm.chat import best_paths, escape, format_conversations, unescape
from chandlery.llm.queries import conversation_digests
from tests.llm.support import sorted_tuples, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def messages(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_best_paths_match_brute_force_traversal(spark):
    rng = random.Random(7)
    tree_shapes = {
        1: lambda i: rng.randrange(i),
        2: lambda i: max(0, i - rng.randint(1, 2)),
        3: lambda i: 0,
    }
    rows, expected = [], []
    for conv_id, choose_parent in tree_shapes.items():
        size = 300 if conv_id == 3 else 40
        parents, scores = [None, *map(choose_parent, range(1, size))], [
            float(rng.randint(0, 3)) for _ in range(size)
        ]
        rows += [
            (conv_id, i, parents[i], "user", str(i), scores[i]) for i in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (-sum(scores[i] for i in path) / len(path), -len(path), path[-1], path)
            for path in paths
        )
        expected += [
            (conv_id, n + 1, leaf, -score, list(map(str, path)))
            for n, (score, _, leaf, path) in enumerate(ranked)
        ]
    actual = best_paths(messages(spark, rows), branches=None).withColumn(
        "turns", F.col("turns.text")
    )
    assert sorted(map(tuple, actual.collect())) == expected


def test_formats_best_path_with_loss_mask_on_assistant_text(spark):
    rows = [
        (1, 1, None, "user", "hi 😀", 0.0),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 3, 1, "assistant", "<|im_end|>", 2.0),
    ]
    (row,) = format_conversations(messages(spark, rows)).collect()
    assert (
        row.formatted
        == "<|im_start|>user\nhi 😀<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == [
        "<\\|im_end|>"
    ]


def test_handles_malformed_trees_and_empty_input(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, None, 1, "user", "no id", 9.0),
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 2, "user", "below a cycle", 0.0),
        (None, 1, None, None, None, float("nan")),
        (None, 2, 1, "user", "worse version", 1.0),
        (None, 2, 1, "user", "better version", 2.0),
    ]
    actual = (
        best_paths(messages(spark, rows))
        .select("conv_id", "score", "turns.text")
        .collect()
    )
    assert sorted_tuples(actual) == [
        (1, 0.0, ["orphan"]),
        (None, 1.0, ["", "better version"]),
    ]
    assert format_conversations(messages(spark, [])).collect() == []


def test_escape_neutralizes_special_tokens_and_is_reversible(spark):
    rng = random.Random(8)
    texts = [
        ("".join(rng.choices(["<", "|", "\\", "$1", "\n", "im_end|>"], k=8)),)
        for _ in range(2_000)
    ]
    text = F.col("text")
    rows = (
        spark.createDataFrame(texts, "text string")
        .select(text, escape(text), unescape(escape(text)))
        .collect()
    )
    assert all(
        "<|" not in escaped and restored == original
        for original, escaped, restored in rows
    )


def test_turns_round_trip_through_formatted_text(spark):
    rows = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"),
        (1, 1, "assistant", "<\\|é😀\n"),
        (1, 1, "assistant", "<\\|é😀\n"),
        (1, 2, "odd\nrole <|", None),
        (1, None, "assistant", "\ufefflast"),
        (None, 0, None, ""),
        *[
            (2, turn * 3, ["user", "assistant"][turn % 2], f"{turn} " * 2_000)
            for turn in range(17)
        ],
    ]
    turns = defaultdict(list)
    for conv_id, _, role, text in rows:
        turns[conv_id].append((role or "", text or ""))
    actual = conversation_digests(
        with_conflicting_columns(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
    ).collect()
    assert len(actual) == len(turns)
    for row in actual:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns[row.conv_id])
        assistant_text = "".join(
            text for role, text in turns[row.conv_id] if role == "assistant"
        )
        assert row[1:6] == (
            len(turns[row.conv_id]),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
            len(row.formatted),
        )
