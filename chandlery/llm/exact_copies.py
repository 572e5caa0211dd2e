"""Exact deduplication against a minimal perfect hash of previously seen digests.

The history index is sharded by digest. Each slot stores a full digest and the id of its winner, the document to keep.
Documents are looked up by digest, and a hit counts only if the text matches the winner's byte for byte. Unmatched
documents are deduplicated against each other. Digests are pre-aggregated before the shuffle, and full texts are
compared only for candidate duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.corpus import TEXT_KEY, doc_id, text_key, text_or_empty
from chandlery.llm.perfect_hash import PerfectHash
from chandlery.llm.shuffles import filter_by_keys, join_skewed, checkpoint

Digest = Callable[[Column], Column]

DIGEST_BYTES = 32
DIGESTS_PER_SHARD = 8_192
PROBES_PER_GROUP = 1 << 17


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class HistoryIndex:
    """Previously seen documents and their digest index of `shard_count` shards, with one row per non-empty shard."""

    docs: DataFrame
    shards: DataFrame
    shard_count: int


def index_history(docs: DataFrame, digest: Digest = sha256) -> HistoryIndex:
    """Index each distinct digest in `docs` with its largest `doc_id`. `shards` can be persisted for later runs."""
    return _build_index(
        docs,
        docs.select(doc_id(), digest(text_or_empty()).alias("digest")),
        docs.count(),
    )


def find_exact_duplicates(
    docs: DataFrame, history: HistoryIndex | None = None, digest: Digest = sha256
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, `in_history` and `text_key` for each row of `docs`.

    A text found in the history keeps its existing winner; both tables must share the same id space. For other
    duplicates, the largest `doc_id` is kept. If no history is given, the upper half of the id range of `docs` is
    indexed instead, since those rows take precedence over the rest. `group_size` is the number of rows in `docs`
    with the same text.

    Null text is treated as empty, and null ids have the lowest precedence. Only one of a set of identical rows is
    `kept`. Other columns are ignored, and empty input gives empty output. `digest` must return 32 bytes; hash
    collisions never merge distinct texts. Texts are hashed and compared in full, regardless of length.
    """
    texts = docs.select(doc_id(), text_key(), text_or_empty())
    fingerprints = checkpoint(
        texts.select("doc_id", TEXT_KEY, digest(F.col("text")).alias("digest"))
    )
    digest_groups = checkpoint(
        _look_up(fingerprints, history or _index_upper_half(docs, fingerprints))
    )

    is_unique = (F.col("group_size") == 1) & F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    duplicate_groups = digest_groups.where(~is_unique)
    candidate_keys = join_skewed(
        fingerprints,
        duplicate_groups.select("digest", "group_size"),
        ["digest"],
        "doc_id",
        size="group_size",
    )
    candidates = _lookup_texts(
        texts, checkpoint(candidate_keys.select("doc_id")), digest
    )
    winners = duplicate_groups.select(
        F.col("keep_id").alias("doc_id"), "digest", "in_history"
    )
    known_texts = candidates
    if history:
        known_texts = known_texts.union(
            _lookup_texts(
                history.docs.select(doc_id(), text_key(), text_or_empty()),
                winners,
                digest,
            )
        )
    resolved = _resolve_hash_collisions(
        candidates, _with_history_text(winners, known_texts)
    )
    return resolved.unionByName(
        digest_groups.where(is_unique).withColumn("kept", F.lit(True))
    )


def _index_upper_half(docs: DataFrame, fingerprints: DataFrame) -> HistoryIndex:
    min_id, max_id, row_count = fingerprints.agg(
        F.min("doc_id"), F.max("doc_id"), F.count("*")
    ).first()
    return _build_index(
        docs,
        fingerprints.where(F.col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2),
        row_count,
    )


def _build_index(
    docs: DataFrame, fingerprints: DataFrame, row_count: int
) -> HistoryIndex:
    def build_shard(shard: pa.Table) -> pa.Table:
        keys = _words(shard["digest"])
        perfect_hash = PerfectHash.over(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "level_sizes": [perfect_hash.level_sizes],
                "bits": [perfect_hash.bits],
                "digests": [keys[slot_order].tobytes()],
                "winners": pa.ListArray.from_arrays(
                    [0, len(keys)], shard["winner"].take(slot_order).combine_chunks()
                ),
            }
        )

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_count = max(row_count // DIGESTS_PER_SHARD, 4 * num_partitions)
    winners = (
        fingerprints.groupBy("digest")
        .agg(F.max("doc_id").alias("winner"))
        .withColumn("shard", _shard_id(shard_count))
    )
    schema = "shard bigint, level_sizes array<bigint>, bits binary, digests binary, winners array<bigint>"
    return HistoryIndex(
        docs, winners.groupBy("shard").applyInArrow(build_shard, schema), shard_count
    )


def _look_up(fingerprints: DataFrame, history: HistoryIndex) -> DataFrame:
    """Return each digest's row count, max id and `keep_id` (the indexed winner if present, otherwise the max id).

    When the input is large relative to the history, shards are replicated to bound the number of probes per replica.
    """

    def probe_shard(groups: pa.Table, shard: pa.Table) -> pa.Table:
        keep_id = groups["doc_id"]
        in_history = np.zeros(len(groups), bool)
        if len(groups) and len(shard):
            keys = _words(groups["digest"])
            slots = (
                PerfectHash(shard["level_sizes"][0].as_py(), shard["bits"][0].as_py())
                .slots(keys)
                .clip(0)
            )
            in_history = (_words(shard["digests"])[slots] == keys).all(axis=1)
            keep_id = pc.if_else(
                in_history, shard["winners"][0].values.take(slots), keep_id
            )
        result = groups.drop_columns(["shard", "copy"]).append_column(
            "keep_id", keep_id
        )
        return result.append_column("in_history", pa.array(in_history))

    num_replicas = fingerprints.count() // (history.shard_count * PROBES_PER_GROUP) + 1
    groups = (
        fingerprints.groupBy("digest")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max(TEXT_KEY).alias(TEXT_KEY),
            F.count("*").alias("group_size"),
        )
        .withColumns(
            {
                "shard": _shard_id(history.shard_count),
                "copy": F.pmod(F.hash("digest"), F.lit(num_replicas)),
            }
        )
    )
    shards = history.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    schema = f"digest binary, doc_id bigint, {TEXT_KEY} bigint, group_size bigint, keep_id bigint, in_history boolean"
    return (
        groups.groupBy("shard", "copy")
        .cogroup(shards.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, schema)
    )


def _lookup_texts(texts: DataFrame, doc_ids: DataFrame, digest: Digest) -> DataFrame:
    """Return the rows of `texts` whose id appears in `doc_ids`, with a `digest` column added."""
    matched = filter_by_keys(texts, doc_ids, {"doc_id": F.col("doc_id")})
    return checkpoint(matched.withColumn("digest", digest(F.col("text"))))


def _with_history_text(winners: DataFrame, known_texts: DataFrame) -> DataFrame:
    """Add `winner_text` by joining on id and digest. It is null if the document is no longer in the history."""
    join_key = F.struct("doc_id", "digest").alias("locator")
    matched = filter_by_keys(
        known_texts, winners, {name: F.col(name) for name in ("doc_id", "digest")}
    )
    winner_texts = matched.groupBy(join_key).agg(F.min("text").alias("winner_text"))
    return (
        winners.select(join_key, "*")
        .join(winner_texts, "locator", "left")
        .withColumnRenamed("doc_id", "winner")
    )


def _resolve_hash_collisions(candidates: DataFrame, winners: DataFrame) -> DataFrame:
    """Compare each candidate with its digest's winner, and group mismatches by their full text (`variant`)."""
    is_mismatch = ~F.col("text").eqNullSafe(F.col("winner_text"))
    group_key = F.struct(
        "digest", F.when(is_mismatch, F.col("text")).alias("variant")
    ).alias("group")
    compared = checkpoint(
        join_skewed(candidates, winners, ["digest"], "doc_id")
        .groupBy(
            group_key,
            "doc_id",
            TEXT_KEY,
            "winner",
            (F.col("in_history") & ~is_mismatch).alias("in_history"),
        )
        .agg(F.count("*").alias("repeats"))
    )
    group_stats = compared.groupBy("group").agg(
        F.max("doc_id").alias("greatest"), F.sum("repeats").alias("group_size")
    )
    keep_id = F.when(F.col("in_history"), F.col("winner")).otherwise(F.col("greatest"))
    return (
        join_skewed(
            compared, checkpoint(group_stats), ["group"], "doc_id", size="group_size"
        )
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            "group_size",
            (F.col("doc_id").eqNullSafe(keep_id) & (F.col("repeat") == 1)).alias(
                "kept"
            ),
            "group.digest",
            "in_history",
            TEXT_KEY,
        )
    )


def _shard_id(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shard_count))


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    digest_bytes = b"".join(digests.to_numpy(zero_copy_only=False))
    return np.frombuffer(digest_bytes, np.uint64).reshape(-1, DIGEST_BYTES // 8)
