"""Pack tokenized documents into as few fixed-length training sequences as possible.

Tasks tokenize and chunk the documents, and Spark counts the chunks by length. The packing plan depends only on that
histogram. Each chunk is then assigned to a sequence by its rank among chunks of the same length, computed with a
distributed sort.
"""

import zlib
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm.batches import (
    flat,
    lengths_to_offsets,
    releasing_memory,
    slice_batches,
)
from chandlery.llm.corpus import doc_id, text_or_empty
from chandlery.llm.packing_plan import plan_sequences
from chandlery.llm.shuffles import store
from chandlery.llm.text_encoder import TextEncoder
from chandlery.operators.ranking import number_rows

CAPACITY = 4_096
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "alike",
    "first_offset",
)


def tokenize_and_chunk(
    docs_df: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split the result into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length`, `ids_crc32` (over the ids as little-endian
    32-bit words) and `ids`. A null or empty text produces one chunk containing only `eos_id`. Null and duplicate
    document ids are preserved, other columns are ignored, and empty input produces empty output. The tokenizer file is
    read on the driver and broadcast to the executors.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    @releasing_memory
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(broadcast_tokenizer.value)
        for batch in slice_batches(batches, "text"):
            ids, offsets = flat(encoder.encode(batch["text"]))
            ids, token_counts = (
                np.insert(ids, offsets[1:], eos_id).astype("<i4"),
                np.diff(offsets) + 1,
            )
            chunk_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            )
            lengths = np.minimum(
                token_counts[doc_indices] - chunk_indices * capacity, capacity
            )
            chunk_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids_crc32": [
                        zlib.crc32(chunk)
                        for chunk in np.split(ids, chunk_offsets[1:-1])
                    ],
                    "ids": pa.ListArray.from_arrays(chunk_offsets, ids),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"
    return docs_df.select(doc_id(), text_or_empty()).mapInArrow(
        tokenize_batches, schema
    )


def pack_chunks(chunks_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign `sequence_id` and `offset` to each chunk. Raise ValueError unless every `length` is in [1, `capacity`].

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own slot, including
    duplicates. Rows of equal length are assigned in input order.
    """
    payload = F.struct(*chunks_df.drop("sequence_id", "offset").columns).alias("all")
    stored_df = store(
        chunks_df.select(F.monotonically_increasing_id().alias("row"), payload),
        "pieces",
    )
    lengths_df = stored_df.select(
        "row", F.col("all.length").cast("bigint").alias("length")
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(lengths_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots_df = F.broadcast(
        chunks_df.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    assignments_df = (
        number_rows(lengths_df, ["length", "row"], "rank")
        .join(slots_df, "length")
        .where((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, F.col("alike"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + relative_rank % F.col("alike") * F.col("length")
            ).alias("offset"),
        )
    )
    return stored_df.join(assignments_df.hint("shuffle_hash"), "row").select(
        "all.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus chunk `doc_ids` and `lengths` for the attention mask."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table of the chunk rank range assigned to each length in each packing pattern."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(
            lengths,
            (
                lengths_to_offsets([histogram[length] for length in lengths]) + 1
            ).tolist(),
        )
    )
    slots, sequence_id = [], 0
    for chunks, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(chunks.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    sequence_id,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
