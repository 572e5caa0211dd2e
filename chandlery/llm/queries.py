"""Queries that apply each operator, with its production settings, to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm import credentials, personal_data
from chandlery.llm.chat import (
    format_conversations,
    parse_turns,
    turns_to_messages,
    extract_trained_texts,
)
from chandlery.llm.corpus import TEXT_KEY, read_table, text_key, resolve_tokenizer_path
from chandlery.llm.exact_copies import find_exact_duplicates
from chandlery.llm.expressions import span_report_columns
from chandlery.llm.language import fit_language_model, predict_language
from chandlery.llm.near_copies import find_near_duplicates
from chandlery.llm.near_vectors import find_near_duplicate_vectors
from chandlery.llm.packing import tokenize_and_chunk, pack_chunks
from chandlery.llm.pieces import decode_documents, encode_documents
from chandlery.llm.quality import QualityModel, fit_quality_model, grade_documents

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
JUNK, TOXIC, CLEAN = GRADES = range(3)

# DuckDB SQL equivalent of `exact_duplicate_groups`.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def sentencepiece_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token `ids` and whether they decode to the original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    decoded = decode_documents(
        encode_documents(read_table(spark, corpus_dir, "documents"), model_path),
        model_path,
    )
    is_match = text_key() == F.col(TEXT_KEY)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        is_match.alias("round_trip"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation in `turns`, then parse the formatted text to compute counts and digests."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    loss_text = F.array_join(
        extract_trained_texts(F.col("formatted"), F.col("loss_mask")), ""
    )
    return (
        format_conversations(turns_to_messages(turns))
        .withColumns({"turns": parse_turns(F.col("formatted")), "trained": loss_text})
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("trained").cast("bigint").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
            "formatted",
            "loss_mask",
        )
    )


def pii_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's PII spans and its counts of email addresses, IP addresses, card and phone numbers."""
    detections = personal_data.find_pii(read_table(spark, corpus_dir, "documents"))
    return detections.select(
        "doc_id", *span_report_columns(F.col("spans"), personal_data.BASE_KINDS)
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training to measure accuracy."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = predict_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's links and connected component at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Fit a quality model on the corpus labels, mapped to three grades: junk, well-formed but toxic, and clean."""
    is_good = F.col("quality") == 1
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(is_good & (F.col("toxic") == 1), TOXIC)
        .when(is_good, CLEAN)
    )
    ratings = read_table(spark, corpus_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return fit_quality_model(
        read_table(spark, corpus_dir, "documents"), ratings, len(GRADES)
    )


def document_grades(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's expected grade, marking it `kept` if its probability of being clean is at least 0.5."""
    return grade_documents(
        read_table(spark, corpus_dir, "documents"), quality_model(spark, corpus_dir)
    ).drop(TEXT_KEY)


def secrets_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's secret spans and its counts of secret assignments, access keys and hexadecimal keys."""
    detections = credentials.find_secrets(read_table(spark, corpus_dir, "documents"))
    return detections.select(
        "doc_id", *span_report_columns(F.col("spans"), credentials.BASE_KINDS)
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_table(spark, corpus_dir, "documents")).drop(
        TEXT_KEY
    )


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest ID in each group as `kept`."""
    return find_exact_duplicates(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def packing_layout(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 4096-token sequences, with checksums instead of token IDs."""
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return pack_chunks(
        tokenize_and_chunk(
            read_table(spark, corpus_dir, "documents"), tokenizer, END_OF_DOCUMENT_ID
        ).drop("ids")
    )
