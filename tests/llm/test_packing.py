import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chandlery.llm.corpus import read_table, resolve_tokenizer_path
from chandlery.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from chandlery.llm.packing_plan import enumerate_patterns, fit_repeats, plan_sequences
from chandlery.llm.queries import WORD_TOKENIZER, packing_layout
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    sorted_tuples,
)

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def reference_pieces(rows, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            chunks.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    return sorted_tuples(chunks)


def validate_and_count_sequences(packed_rows, capacity: int) -> int:
    """Assert that sequences have no gaps and fit within the capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_fit_satisfies_non_negative_least_squares_optimality_conditions():
    target_counts = np.append(
        0, np.random.default_rng(16).integers(1, 1_000, 32)
    ).astype(float)
    lengths, counts = enumerate_patterns(np.arange(1, 33), 32)
    assert ((lengths * counts).sum(axis=0) == 32).all()
    patterns = np.array(
        [np.bincount(*column, 33) for column in zip(lengths.T, counts.T)]
    )
    repeats = fit_repeats(lengths, counts, target_counts)
    neg_gradient = patterns @ (
        (target_counts - np.array([*repeats.values()]) @ patterns[[*repeats]])
        * (np.arange(33) / 33) ** 2
    )
    assert (
        min(repeats.values()) >= 0
        and neg_gradient.max() < 1e-2
        and np.abs(neg_gradient[[*repeats]]).max() < 1e-2
    )


@pytest.mark.parametrize(
    ("histogram", "most"),
    [
        ({}, 0),
        ({4096: 5}, 5),
        ({1: 10**9}, 244_141),
        ({2049: 100, 2047: 100}, 100),
        ({3000: 7, 5: 2}, 7),
        ({1365: 3_000, 1368: 1, 1360: 1}, 1_001),
        # Best-fit packing alone would need 11,000 sequences here.
        ({2112: 6_000, 1152: 6_000, 1216: 6_000, 832: 12_000}, 9_000),
    ],
)
def test_plan_packs_all_chunks_within_max_sequence_count(histogram, most):
    plan = plan_sequences(histogram, 4096)
    assert (
        sum(
            (
                Counter({length: count * repeats for length, count in pattern.items()})
                for pattern, repeats in plan
            ),
            Counter(),
        )
        == histogram
    )
    assert all(sum(pattern.elements()) <= 4096 for pattern, _ in plan)
    assert sum(repeats for _, repeats in plan) <= most


def test_plan_for_billion_chunks_is_near_lower_bound():
    lengths = (
        np.random.default_rng(17).lognormal(6.5, 1, 200_000).astype(int) % 4096 + 1
    )
    plan = plan_sequences(
        {length: 5_000 * count for length, count in Counter(lengths.tolist()).items()},
        4096,
    )
    assert sum(repeats for _, repeats in plan) <= 1.001 * 5_000 * lengths.sum() / 4096
    assert sum(len(pattern) for pattern, _ in plan) < 100_000


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_are_fully_tokenized_and_packed(spark, name):
    rng = random.Random(18)
    fragments = [
        " ",
        "\n",
        "\xa0",
        "\x1c",
        "it",
        "'s",
        "É",
        "é",
        "́",
        "ΟΔΟΣ",
        "12",
        "?!",
        "<|endoftext|>",
    ]
    fragments += [" ", ". ", ", ", ".", "Word", "J\u030c", "<|ENDOFTEXT|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 99,
        "a " * 100,
        random_text(rng, 900),
        *["".join(rng.choices(fragments, k=20)) for _ in range(200)],
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    packed_df = pack_chunks(
        tokenize_and_chunk(
            make_documents(spark, rows), resolve_tokenizer_path(name), 1, capacity=100
        ),
        capacity=100,
    )
    packed_rows = packed_df.collect()
    assert sorted_tuples(row[:5] for row in packed_rows) == reference_pieces(
        rows, name, 100
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_rows, 100)
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in packed_rows
    )


def test_sample_documents_are_packed_efficiently(spark, data_dir):
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    layout_df = packing_layout(spark, data_dir)
    packed_rows = layout_df.collect()
    assert layout_df.columns == [*PIECE_COLUMNS, "sequence_id", "offset"]
    assert sorted_tuples(row[:5] for row in packed_rows) == reference_pieces(
        texts, WORD_TOKENIZER, 4096
    )
    assert (
        validate_and_count_sequences(packed_rows, 4096)
        <= 1.01 * sum(row.length for row in packed_rows) / 4096 + 1
    )


def test_empty_input_returns_no_rows_and_oversized_chunk_raises(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                make_documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), 1
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            spark.createDataFrame([(11,), (None,), (10,)], "length int"), capacity=10
        )
