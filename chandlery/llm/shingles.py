"""Executor-side computation of word shingle sets and their MinHash signatures."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chandlery.llm.batches import hash_words, splitmix64, split_words

_SHINGLES_PER_BATCH = 1_024


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after lowercasing ASCII letters.

    A text with fewer than `shingle_size` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    ngram_hashes = [hash_words(words.values)]
    for offset in range(1, shingle_size):
        ngram_hashes.append(
            splitmix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][offset:]
        )
    sets = []
    for start, end in pairwise(words.offsets.to_pylist()):
        offset = max(min(shingle_size, end - start) - 1, 0)
        shingles = np.sort(ngram_hashes[offset][start : end - offset])
        sets.append(np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1])))
    return sets


def minhash_signatures(sets: list[np.ndarray], num_permutations: int) -> np.ndarray:
    """Return each set's minimum under each of `num_permutations` permutations of the 64-bit hash space."""
    multipliers = (splitmix64(np.arange(1, num_permutations + 1, dtype=np.uint64)) | 1)[
        :, None
    ]
    signatures = np.full(
        (len(sets), num_permutations), np.iinfo(np.uint64).max, np.uint64
    )
    for signature, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = multipliers * shingles[start : start + _SHINGLES_PER_BATCH]
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return signatures
