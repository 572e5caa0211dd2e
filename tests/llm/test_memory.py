"""Tests for the memory usage of a long-lived Python worker during and after a task."""

import platform
import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from chandlery.llm.batches import (
    WordCache,
    release_memory,
    releasing_memory,
    split_words,
)
from chandlery.llm.corpus import resolve_tokenizer_path
from chandlery.llm.queries import WORD_TOKENIZER
from chandlery.llm.text_encoder import TextEncoder
from tests.llm.support import random_text

needs_glibc = pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap can be trimmed"
)


def resident_mb() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


@needs_glibc
def test_task_releases_freed_memory_to_os():
    retained_blocks, peak_rss_mb = [], []

    @releasing_memory
    def task(batches):
        blocks = [np.ones(8_000) for _ in range(1_600)]
        retained_blocks.extend(blocks[99::100])
        peak_rss_mb.append(resident_mb())
        yield from batches

    batch = pa.record_batch({"id": [1, 2]})
    assert list(task(iter([batch]))) == [batch]
    assert resident_mb() < peak_rss_mb[0] - 70


@needs_glibc
def test_repeated_encoder_creation_does_not_leak_memory():
    tokenizer_json = Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    texts = pa.array([random_text(random.Random(22), 30_000)])
    rss_samples = []
    for _ in range(8):
        TextEncoder(tokenizer_json).encode(texts)
        release_memory()
        rss_samples.append(resident_mb())
    assert np.median(np.diff(rss_samples)) < 1


def test_word_cache_does_not_store_words_as_python_objects():
    cache = WordCache()
    words = split_words(pa.array([" ".join(map(str, range(50_000)))]))
    tracemalloc.start()
    try:
        ids = cache.ids_of(
            words, lambda uncached_words: [[int(word)] for word in uncached_words]
        )
        traced_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.to_pylist() == [list(range(50_000))] and traced_bytes < 20 * 50_000
