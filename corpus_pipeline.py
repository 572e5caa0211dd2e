"""Build training sequences from raw documents: quality filtering, exact and near deduplication, PII masking, packing.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, including extra ones, and all accept an empty DataFrame. Text is never truncated.

A row with a null ID is evaluated on its text like any other, but deduplication prefers a duplicate with a non-null ID.
Nulls in other columns have no effect. Of rows with the same ID and text, each of the first three stages outputs at
most one, while the last two process each row independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.corpus import (
    read_table,
    filter_kept_documents,
    resolve_tokenizer_path,
)
from chandlery.llm.exact_copies import find_exact_duplicates
from chandlery.llm.near_copies import find_near_duplicates
from chandlery.llm.packing import tokenize_and_chunk, pack_chunks
from chandlery.llm.personal_data import mask_pii
from chandlery.llm.quality import grade_documents
from chandlery.llm.queries import END_OF_DOCUMENT_ID, WORD_TOKENIZER, quality_model
from chandlery.llm.shuffles import store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than junk or toxic. Drop null or blank texts and duplicate rows."""
    return filter_kept_documents(
        docs, grade_documents(docs, quality_model(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ID. Null text is treated as empty."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words are kept unclustered."""
    return filter_kept_documents(docs, find_near_duplicates(docs))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`. Preserve all rows and null texts."""
    masked = mask_pii(docs)
    return (
        masked.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and sequence position. Null text is treated as empty."""
    return pack_chunks(
        tokenize_and_chunk(
            docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
        )
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("pii", mask_private_spans),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each intermediate result as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in cleaning_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
