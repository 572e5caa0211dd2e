"""A quality classifier trained on graded ratings, using ordinal regression on hashed text features.

A linear model scores each text, and ordered thresholds divide the scores into grades:
P(grade > k) = sigmoid(score - threshold k). This gives the expected grade, used for ranking, and the tail probability
of reaching a given grade, used for filtering.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chandlery.llm.batches import (
    hash_words,
    lengths_to_offsets,
    release_memory,
    releasing_memory,
    slice_batches,
)
from chandlery.llm.corpus import TEXT_KEY, doc_id, text_key, text_or_empty
from chandlery.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from chandlery.llm.shuffles import filter_by_keys, checkpoint

FEATURE_BITS = 20
SAMPLE_ROWS = 20_000
SAMPLE_FEATURES = 6_000_000

_SAMPLE_PARTITIONS = 16
# Added to the term frequency denominator so that no single word dominates a very short text.
_PADDING_TOKENS = 30
# The first feature indices are reserved for binned text shape statistics: token repetition and uppercase ratio.
_SHAPE_BINS = 8
_SPACE, _LETTER, _DIGIT, _SYMBOL = range(4)
_BYTE_CLASSES = np.array(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalpha()
            else _DIGIT if chr(byte).isdigit() else _SYMBOL * (byte > 32)
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    num_grades: int,
    sample_rows: int = SAMPLE_ROWS,
    sample_features: int = SAMPLE_FEATURES,
) -> QualityModel:
    """Fit a model on the full text of documents whose `grade` in `ratings` is between 0 and `num_grades` - 1.

    Training uses a sample, selected by ID hash, of at most `sample_rows` documents with at most `sample_features`
    non-zero feature values in total. A document with several ratings gets the lowest. Null, out-of-range and unmatched
    ratings are ignored. If none remain, the model predicts the top grade for every text.
    """
    labels = (
        ratings.select(doc_id(), F.col("grade").cast("int"))
        .where(F.col("grade").between(0, num_grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
    )
    sample = checkpoint(
        labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    @releasing_memory
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            matrix = text_features(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    TEXT_KEY: batch[TEXT_KEY],
                    "size": np.diff(matrix.offsets),
                    "columns": [
                        row.tobytes()
                        for row in np.split(matrix.columns, matrix.offsets[1:-1])
                    ],
                    "values": [
                        row.tobytes()
                        for row in np.split(matrix.values, matrix.offsets[1:-1])
                    ],
                }
            )

    texts = filter_by_keys(
        docs.select(doc_id(), text_or_empty()), sample, {"doc_id": F.col("doc_id")}
    ).select("*", text_key())
    schema = (
        f"doc_id bigint, {TEXT_KEY} bigint, size bigint, columns binary, values binary"
    )
    features = checkpoint(
        texts.mapInArrow(extract_features, schema).dropDuplicates(["doc_id", TEXT_KEY])
    )
    selected = checkpoint(_limit_to_feature_budget(features, sample, sample_features))
    model = QualityModel(
        *fit_cumulative_link(*_fetch_examples(features, selected), num_grades)
    )
    release_memory()
    return model


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability`, `kept`, `grade_probabilities` and `text_key` for each row.

    The tail probability is P(grade >= `min_grade`), where `min_grade` defaults to the top grade. `kept` is true if it
    is at least `min_probability`. Null, empty or blank text gets grade 0 with probability 1. Null and duplicate IDs
    are preserved, other columns are ignored, and empty input gives empty output. Texts are never truncated, and no
    shuffle is needed.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights.astype(np.float32))
    thresholds = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    min_grade = len(model.thresholds) if min_grade is None else min_grade

    @releasing_memory
    def predict_grades(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            matrix = text_features(batch["text"])
            tail_probs = sigmoid(matrix.times(weights.value)[:, None] - thresholds)
            tail_probs[np.diff(matrix.offsets) == 0, 1:] = 0
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_grade": tail_probs[:, 1:].sum(axis=1),
                    "tail_probability": tail_probs[:, min_grade],
                    "kept": tail_probs[:, min_grade] >= min_probability,
                    "grade_probabilities": list(tail_probs[:, :-1] - tail_probs[:, 1:]),
                    TEXT_KEY: batch[TEXT_KEY],
                }
            )

    schema = (
        "doc_id bigint, expected_grade double, tail_probability double, kept boolean, "
        f"grade_probabilities array<double>, {TEXT_KEY} bigint"
    )
    return docs.select(doc_id(), text_key(), text_or_empty()).mapInArrow(
        predict_grades, schema
    )


def text_features(texts: pa.Array) -> SparseRows:
    """Build one sparse row per text: the square root of each hashed token's frequency, plus two text shape bins.

    A token is a lowercased run of letters, of digits or of other visible characters. Blank text has no features.
    """
    tokens, text_indices = _tokenize(pc.utf8_lower(texts))
    reserved = 2 * _SHAPE_BINS
    buckets = (hash_words(tokens) % np.uint64((1 << FEATURE_BITS) - reserved)).astype(
        np.int64
    ) + reserved
    cells, counts = np.unique(
        text_indices << FEATURE_BITS | buckets, return_counts=True
    )
    total, distinct = (
        np.bincount(rows, minlength=len(texts))
        for rows in (text_indices, cells >> FEATURE_BITS)
    )

    nonblank = np.flatnonzero(total)
    data, offsets = _concat_utf8_bytes(texts)
    num_upper = np.diff(
        np.searchsorted(
            np.flatnonzero((data >= ord("A")) & (data <= ord("Z"))), offsets
        )
    )
    stats = (
        np.log2(total[nonblank] / distinct[nonblank]),
        _SHAPE_BINS * num_upper[nonblank] / np.diff(offsets)[nonblank],
    )
    bins = [
        np.minimum(stat.astype(int), _SHAPE_BINS - 1) + i * _SHAPE_BINS
        for i, stat in enumerate(stats)
    ]

    term_frequencies = counts / (total[cells >> FEATURE_BITS] + _PADDING_TOKENS)
    values = np.concatenate([np.sqrt(term_frequencies), np.ones(2 * len(nonblank))])
    cells = np.concatenate(
        [cells, *[nonblank << FEATURE_BITS | shape_bin for shape_bin in bins]]
    )
    order = np.argsort(cells, kind="stable")
    row_starts = np.searchsorted(
        cells[order], np.arange(len(texts) + 1) << FEATURE_BITS
    )
    columns = cells[order] & ((1 << FEATURE_BITS) - 1)
    return SparseRows(
        row_starts,
        columns.astype(np.int32),
        values[order].astype(np.float32),
        1 << FEATURE_BITS,
    )


def _limit_to_feature_budget(
    features: DataFrame, sample: DataFrame, budget: int
) -> DataFrame:
    """Select one text per sampled ID, in sample order, while the cumulative feature count is within `budget`."""
    first_texts = features.groupBy("doc_id").agg(
        F.min(F.struct(TEXT_KEY, "size")).alias("text")
    )
    running_total = F.sum("text.size").over(
        Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    selected = (
        sample.join(first_texts, "doc_id")
        .withColumn("used", running_total)
        .where(F.col("used") <= budget)
    )
    return selected.where(F.col("text.size") > 0).select(
        "doc_id", f"text.{TEXT_KEY}", "text.size", "grade"
    )


def _fetch_examples(
    features: DataFrame, selected: DataFrame
) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and grades of the selected texts on the driver, ordered by document ID.

    Features are streamed one partition at a time into preallocated arrays. Collecting them all at once would leave
    several copies in buffers that the JVM and Arrow retain for the rest of the job.
    """
    index = selected.toArrow().sort_by("doc_id")
    ids = index["doc_id"].to_numpy()
    offsets = lengths_to_offsets(index["size"].to_numpy())
    columns = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    examples = features.join(F.broadcast(selected), ["doc_id", TEXT_KEY], "left_semi")
    for row in examples.repartition(_SAMPLE_PARTITIONS).toLocalIterator():
        start = offsets[np.searchsorted(ids, row["doc_id"])]
        columns[start : start + row["size"]] = np.frombuffer(row["columns"], np.int32)
        values[start : start + row["size"]] = np.frombuffer(row["values"], np.float32)
    return (
        SparseRows(offsets, columns, values, 1 << FEATURE_BITS),
        index["grade"].to_numpy(),
    )


def _concat_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offset of each text."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(encoded), np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of all texts and the index of each token's source text."""
    data, offsets = _concat_utf8_bytes(texts)
    classes = _BYTE_CLASSES.take(data)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = classes[1:] != classes[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(data)],
    )
    is_visible = classes[starts[:-1]] != _SPACE
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return runs.filter(is_visible), text_indices[is_visible]
