import random
from functools import cache
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from chandlery.llm.corpus import read_table, resolve_tokenizer_path
from chandlery.llm.lattice import Lattice, boundary_states, max_plus_product
from chandlery.llm.piece_model import SentencePieceModel
from chandlery.llm.pieces import decode_documents, encode_documents
from chandlery.llm.queries import PIECE_MODEL, sentencepiece_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    sorted_tuples,
)

MODEL_PATH = resolve_tokenizer_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


def make_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(4)
    fragments = [
        " ",
        "  ",
        " " * 19,
        "\n",
        "a",
        "aaaaaaaaa",
        "the",
        "inter",
        "nation",
        "al",
    ]
    fragments += ["=" * 11, "é", "𒀀", "日本", "<s>", "42"]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def encode_in_chunks(
    model: SentencePieceModel, text: str, chunk_size: int
) -> list[int]:
    normalized = model.normalise(text)
    overlap = model.longest_piece
    windows = [
        (
            normalized[max(start - overlap, 0) : start + chunk_size + overlap],
            left,
            left + min(chunk_size, len(normalized) - start),
        )
        for start in range(0, len(normalized), chunk_size)
        for left in [min(start, overlap)]
    ]
    states = boundary_states([model.transfer(*window) for window in windows])
    return [
        i
        for window, state_pair in zip(windows, states)
        for i in model.backtrace(*window, *state_pair)
    ]


@pytest.mark.parametrize("chunk", [1, 3, 17, 40])
def test_chunked_encoding_matches_whole_text_bpe_for_any_chunk_size(chunk):
    model = SentencePieceModel(Path(MODEL_PATH).read_bytes())
    for text in make_fuzz_texts(40):
        assert encode_in_chunks(model, text, chunk) == REFERENCE_TOKENIZER.encode(text)


def test_chunked_encoding_matches_sentencepiece_score_on_unigram_model():
    """Use a unigram model built from the sample vocabulary with random scores."""
    rng = random.Random(21)
    unigram = sentencepiece_model_pb2.ModelProto.FromString(
        Path(MODEL_PATH).read_bytes()
    )
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    for piece in unigram.pieces:
        piece.score = -rng.randint(1, 20)
    model, reference = SentencePieceModel(
        model_bytes := unigram.SerializeToString()
    ), SentencePieceProcessor(model_proto=model_bytes)
    for text in make_fuzz_texts(40):
        ids = encode_in_chunks(model, text, 17)
        assert reference.decode(ids) == text
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, reference.encode(text))
        )


def test_scan_finds_optimal_unigram_segmentation():
    rng = random.Random(5)
    scores = {
        piece: -rng.randint(1, 9)
        for piece in ["a", "b", "aa", "ab", "ba", "aab", "bab", "abab", "bbb"]
    }
    lattice = Lattice(scores, lambda first, second: True)

    @cache
    def best_score(text: str) -> float:
        return max(
            (
                score + best_score(text[len(piece) :])
                for piece, score in scores.items()
                if text.startswith(piece)
            ),
            default=0,
        )

    for text in ("".join(rng.choices("ab", k=35)) for _ in range(30)):
        paths = [
            {
                entry: lattice.best_paths(text, left, entry, left + 5)
                for entry in lattice.entries(text, left)
            }
            for left in range(0, len(text), 5)
        ]
        matrices = [
            {(a, b): score for a in chunk for b, (score, _) in chunk[a].items()}
            for chunk in paths
        ]
        assert max_plus_product(
            max_plus_product(*matrices[:2]), matrices[2]
        ) == max_plus_product(matrices[0], max_plus_product(*matrices[1:3]))
        pieces = [
            piece
            for chunk, (a, b) in zip(paths, boundary_states(matrices))
            for piece in chunk[a][b][1]
        ]
        assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best_score(
            text
        )


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark):
    long_text = random_text(random.Random(6), 3_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *make_fuzz_texts(30)]),
        (None, long_text),
        (100, long_text),
        (100, long_text),
        (100, long_text[::-1]),
    ]
    encoded_df = encode_documents(
        make_documents(spark, rows), MODEL_PATH, chunk_chars=64
    )
    actual = (
        decode_documents(encoded_df, MODEL_PATH)
        .select("doc_id", "ids", "text")
        .collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""), text or "")
        for doc_id, text in rows
    )


def test_handles_empty_input_and_null_token_ids(spark):
    assert (
        decode_documents(
            encode_documents(make_documents(spark, []), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )
    encoded_df = spark.createDataFrame(
        [(None, "old"), ([], "old")], "ids array<int>, text string"
    )
    assert [row.text for row in decode_documents(encoded_df, MODEL_PATH).collect()] == [
        "",
        "",
    ]


def test_all_sample_documents_round_trip(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = sentencepiece_round_trip(spark, data_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: REFERENCE_TOKENIZER.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
