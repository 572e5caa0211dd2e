"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams in the labelled texts are counted per partition and then aggregated. The model is a matrix of log-probabilities
(languages by hash buckets). Its size is independent of the corpus size, and it is broadcast for scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm.batches import lengths_to_offsets, slice_batches
from chandlery.llm.corpus import doc_id, text_or_empty

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 26
_WINDOW_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    bits: int


def fit_language_model(
    docs: DataFrame, max_order: int = 4, bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full `text` of labelled rows, hashing n-grams of order 1 to `max_order` into 2 ** `bits` buckets.

    Rows with a null `lang` or no letters in their text are skipped. Duplicate rows are each counted.
    Raises ValueError if the model would exceed `MAX_MODEL_CELLS` cells, as it would be too large to broadcast.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty()).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    label_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit((MAX_MODEL_CELLS >> bits) + 1)
        .collect()
    )
    if len(label_counts) << bits > MAX_MODEL_CELLS:
        raise ValueError(
            f"more than {MAX_MODEL_CELLS >> bits} languages need fewer hash bits than {bits}"
        )
    languages = [row["lang"] for row in label_counts]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language: dict[str, np.ndarray] = {}
        for batch in slice_batches(batches, "text"):
            for language in batch["lang"].unique().to_pylist():
                bucket_counts = counts_by_language.setdefault(
                    language, np.zeros((1 << bits) + 1, np.int64)
                )
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for buckets, _, _ in hashed_ngrams(texts, max_order, bits):
                    np.add.at(bucket_counts, buckets, 1)
        for language, bucket_counts in counts_by_language.items():
            nonzero = np.flatnonzero(bucket_counts[:-1])
            yield pa.record_batch(
                {
                    "cell": (languages.index(language) << bits) + nonzero,
                    "n": bucket_counts[nonzero],
                }
            )

    cells = (
        labelled.mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages), 1 << bits), smoothing)
    counts.flat[cells["cell"].to_numpy()] += cells["n"].to_numpy()
    doc_counts = np.array([row["count"] for row in label_counts], float)
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
        max_order,
        bits,
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the most likely language `lang_pred` of the full text, and its posterior probability `score`.

    Predictions use only `text`. The result is `und` with score 0 if the text is null or has no letters, or if the
    model has no languages. Ties are broken alphabetically. Each input row produces one output row, even with a null
    or duplicate id. Other columns are ignored, and no shuffle is required.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        np.pad(model.log_likelihoods, ((0, 0), (0, 1)))
    )
    labels = np.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    max_order = model.max_order
    bits = model.bits

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            log_joint = np.tile(log_priors, (len(batch), 1))
            for buckets, rows, starts in hashed_ngrams(batch["text"], max_order, bits):
                for lang_idx, weights in enumerate(broadcast_weights.value):
                    log_joint[rows, lang_idx] += np.add.reduceat(
                        weights.take(buckets), starts, dtype=np.float64
                    )
            best_idx, score = _posterior(
                log_joint, batch["has_letter"].to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels[best_idx],
                    "score": score,
                }
            )

    texts = docs.select(
        doc_id(), text_or_empty(), text_or_empty().rlike(r"\p{L}").alias("has_letter")
    )
    return texts.mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )


def hashed_ngrams(
    texts: pa.Array, max_order: int, bits: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield the sparse text-by-n-gram matrix in bounded chunks of (buckets, row slice, row start offsets).

    Texts are lowercased and padded with a space on each side. N-grams that cross a text boundary are assigned to
    the sentinel bucket 2 ** `bits`.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer(
        ("".join(padded) + " " * max_order).encode("utf-32-le"), np.uint32
    )
    for start in range(0, offsets[-1], _WINDOW_SIZE):
        size = min(_WINDOW_SIZE, offsets[-1] - start)
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + size),
        )
        starts = np.maximum(offsets[rows] - start, 0)
        ends = offsets[1:][rows] - start
        hashes = np.zeros(size, np.uint32)
        crosses_boundary = np.zeros(size, bool)
        for shift in range(max_order):
            hashes = (
                hashes
                ^ (hashes >> 15)
                ^ code_points[start + shift : start + shift + size]
            ) * _HASH_MULTIPLIER
            buckets = (hashes >> (32 - bits)).astype(np.intp)
            buckets[crosses_boundary] = 1 << bits
            yield buckets, rows, starts
            last_starts = ends - shift - 1
            crosses_boundary[last_starts[(last_starts >= 0) & (last_starts < size)]] = (
                True
            )


def _posterior(
    log_joint: np.ndarray, has_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's argmax and its posterior probability, or -1 and 0 if there are no letters or no languages."""
    if not log_joint.size:
        return np.full(len(log_joint), -1), np.zeros(len(log_joint))
    probability = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    return np.where(has_letter, log_joint.argmax(axis=1), -1), np.where(
        has_letter, probability, 0.0
    )
