"""SentencePiece encoding and decoding, with large documents distributed across tasks by a max-plus parallel scan.

A large document is split into fixed-size chunks, regardless of token boundaries. Each chunk yields a transfer matrix
between its boundary states. The associative product of these matrices determines the state at every boundary, so each
chunk can then be backtraced independently. A document that fits in one chunk is encoded directly, without a shuffle.
"""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chandlery.llm.batches import slice_batches, split_ranges_by_weight
from chandlery.llm.corpus import TEXT_KEY, doc_id, text_key, text_or_empty
from chandlery.llm.lattice import boundary_states
from chandlery.llm.piece_model import SentencePieceModel
from chandlery.llm.shuffles import store

CHUNK_CHARS = 32_768
_TEXT_PER_SLICE = 1 << 19
_IDS_PER_SLICE = 1 << 18
_CHUNK_KEY = ["document", "chunk"]
_CHUNK_SCHEMA = f"doc_id bigint, {TEXT_KEY} bigint, document bigint, chunk bigint"
_WINDOW_COLUMNS = ["window", "left", "right"]
_INT_LIST_TYPE = pa.list_(pa.int32())
_MATRIX_CELLS_TYPE = pa.list_(
    pa.struct({"entry": _INT_LIST_TYPE, "exit": _INT_LIST_TYPE, "score": pa.float64()})
)


def encode_documents(
    docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return `doc_id`, `text_key` and the token `ids` of the full text for every row of `docs`.

    The model is read on the driver and broadcast. Null or empty text yields no tokens. Null document IDs and duplicate
    rows are preserved, other columns are ignored, and empty input gives empty output. For a large document, only
    splitting the text, multiplying the small transfer matrices and concatenating the IDs each run in a single task.
    """
    model = _broadcast_model(docs, model_path)
    texts = docs.select(doc_id(), text_key(), text_or_empty())
    is_large = (F.octet_length("text") > chunk_chars) & (F.length("text") > chunk_chars)
    chunks = store(
        _split_into_chunks(texts.where(is_large), model, chunk_chars).repartition(
            *_CHUNK_KEY
        ),
        "chunks",
    )
    states = _boundary_states(_transfer_matrices(chunks, model))
    return _encode_unchunked(texts.where(~is_large), model).union(
        _backtrace(chunks.join(states, _CHUNK_KEY), model)
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into the `text` column. Null `ids` decode to an empty string.

    The result is the normalised form of the original text. SentencePiece can't distinguish U+2581 from a space and
    decodes both as a space.
    """
    model = _broadcast_model(encoded, model_path)
    without_text = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            for start, end in split_ranges_by_weight(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), _IDS_PER_SLICE
            ):
                part = batch.slice(start, end - start)
                texts = [
                    (
                        processor.decode(ids.values.to_numpy().tolist())
                        if ids.values
                        else ""
                    )
                    for ids in part["ids"]
                ]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return without_text.mapInArrow(
        decode, without_text.withColumn("text", F.lit(None).cast("string")).schema
    )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def _encode_unchunked(texts: DataFrame, model: Broadcast) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceModel(model.value)
        for batch in slice_batches(batches, "text", _TEXT_PER_SLICE):
            yield batch.drop_columns("text").append_column(
                "ids", tokenizer.encode(batch["text"].to_pylist())
            )

    return texts.mapInArrow(encode, f"doc_id bigint, {TEXT_KEY} bigint, ids array<int>")


def _split_into_chunks(
    texts: DataFrame, model: Broadcast, chunk_chars: int
) -> DataFrame:
    """Split normalised text into chunks, each `window[left:right]`, with overlap for tokens that cross a boundary."""
    overlap = SentencePieceModel(model.value).longest_piece

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for row in slice_batches(batches, "text", size=1):
            text = processor.normalize(row["text"][0].as_py())
            starts = range(0, max(len(text), 1), chunk_chars)
            lefts = [min(start, overlap) for start in starts]
            rights = [
                left + min(chunk_chars, len(text) - start)
                for start, left in zip(starts, lefts)
            ]
            windows = [
                text[start - left : start + chunk_chars + overlap]
                for start, left in zip(starts, lefts)
            ]
            keys = {
                name: pa.repeat(row[name][0], len(starts))
                for name in ("doc_id", TEXT_KEY, "document")
            }
            keys["chunk"] = pa.array(range(len(starts)))
            yield pa.record_batch(
                keys | {"window": windows, "left": lefts, "right": rights}
            )

    schema = f"{_CHUNK_SCHEMA}, window string, left bigint, right bigint"
    return store(
        texts.withColumn("document", F.monotonically_increasing_id()), "giants"
    ).mapInArrow(split_texts, schema)


def _transfer_matrices(chunks: DataFrame, model: Broadcast) -> DataFrame:
    def compute_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache the matrices: the most expensive chunks are long runs of one character, which tend to repeat.
        get_matrix = lru_cache(8)(SentencePieceModel(model.value).transfer)
        for batch in slice_batches(batches, "window"):
            matrices = [
                get_matrix(**chunk)
                for chunk in batch.select(_WINDOW_COLUMNS).to_pylist()
            ]
            cells = [
                [(*states, score) for states, score in matrix.items()]
                for matrix in matrices
            ]
            yield batch.select(_CHUNK_KEY).append_column(
                "cells", pa.array(cells, _MATRIX_CELLS_TYPE)
            )

    schema = "document bigint, chunk bigint, cells array<struct<entry: array<int>, exit: array<int>, score: double>>"
    return chunks.select(*_CHUNK_KEY, *_WINDOW_COLUMNS).mapInArrow(
        compute_matrices, schema
    )


def _boundary_states(matrices: DataFrame) -> DataFrame:
    def scan(document: pa.Table) -> pa.Table:
        document = document.sort_by("chunk")
        transfers = [
            {
                (tuple(cell["entry"]), tuple(cell["exit"])): cell["score"]
                for cell in cells
            }
            for cells in document["cells"].to_pylist()
        ]
        entries, exits = (
            pa.array(states, _INT_LIST_TYPE)
            for states in zip(*boundary_states(transfers))
        )
        return (
            document.select(_CHUNK_KEY)
            .append_column("entry", entries)
            .append_column("exit", exits)
        )

    schema = "document bigint, chunk bigint, entry array<int>, exit array<int>"
    return matrices.groupBy("document").applyInArrow(scan, schema)


def _backtrace(chunks: DataFrame, model: Broadcast) -> DataFrame:
    def backtrace_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        backtrace = lru_cache(8)(SentencePieceModel(model.value).backtrace)
        for batch in slice_batches(batches, "window"):
            ids = [
                backtrace(
                    row["window"],
                    row["left"],
                    row["right"],
                    tuple(row["entry"]),
                    tuple(row["exit"]),
                )
                for row in batch.to_pylist()
            ]
            yield batch.select(["doc_id", TEXT_KEY, *_CHUNK_KEY]).append_column(
                "ids", pa.array(ids, _INT_LIST_TYPE)
            )

    return (
        chunks.mapInArrow(backtrace_chunks, f"{_CHUNK_SCHEMA}, ids array<int>")
        .groupBy("document", "doc_id", TEXT_KEY)
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"]
            ).alias("ids")
        )
        .drop("document")
    )
