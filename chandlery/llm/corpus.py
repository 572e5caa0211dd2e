"""Helpers for reading corpus tables and filtering documents by keep/drop decisions."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.shuffles import filter_by_keys, checkpoint

TEXT_KEY = "text_key"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `conversations`."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows that share a `doc_id`."""
    return F.xxhash64(text_or_empty()).alias(TEXT_KEY)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the deduplicated rows of `docs` marked as kept in `decisions` (`doc_id`, `text_key`, `kept`)."""
    join_keys = {"doc_id": doc_id(), TEXT_KEY: text_key()}
    affected_keys = checkpoint(
        decisions.groupBy(*join_keys)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("repeats"))
        .where(~F.col("kept") | (F.col("repeats") > 1))
    )
    deduplicated = filter_by_keys(
        docs, affected_keys.where("kept"), join_keys
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_keys(docs, affected_keys, join_keys, how="left_anti").union(
        deduplicated
    )
