"""Arrow helpers for executor-side code."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

SLICE_BYTES = 2 << 20
_WORDS_PER_BATCH = 4_096


def release_memory() -> None:
    """Release unused memory to the OS from the Arrow memory pool and, on glibc, the C heap."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(ctypes.c_size_t(0))


def releasing_memory(function: BatchFunction) -> BatchFunction:
    """Wrap `function` to release memory when its task ends, so idle Python workers don't stay at peak usage."""

    @wraps(function)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return wrapper


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `size` bytes of `text_col` each. Longer values are kept whole."""
    for batch in batches:
        for start, end in split_ranges_by_weight(
            pc.binary_length(batch[text_col]).to_numpy(), size
        ):
            yield batch.slice(start, end - start)


def split_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total weight, excluding each range's last item, is less than `limit`."""
    _, starts = np.unique(lengths_to_offsets(weights)[:-1] // limit, return_index=True)
    return pairwise([*starts.tolist(), len(weights)])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow ListArray with one list per NumPy array."""
    values = (
        np.concatenate(arrays).astype(dtype, copy=False)
        if len(arrays)
        else np.empty(0, dtype)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), values
    )


def flat(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column and return its values and list offsets."""
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(
        pc.list_value_length(list_array).to_numpy()
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace (space, tab, LF, VT, FF and CR), dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        tokens.values.filter(is_word),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word's bytes, computed once per distinct word."""
    dict_array = words.cast(pa.binary()).dictionary_encode()
    distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[dict_array.indices.to_numpy()]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def encode_word_lists(
    word_lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token IDs for each word list. Each distinct word is passed to `encode` once."""
    dict_array = word_lists.flatten().dictionary_encode()
    token_ids = encode(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ),
        token_ids.values,
    )


class WordCache:
    """Cache of token IDs per word, cleared once it exceeds `max_words` words or `max_ids` token IDs.

    Words are stored in a single Arrow array, which uses a fraction of the memory of a Python dict.
    """

    def __init__(self, max_words: int = 500_000, max_ids: int = 4 << 20):
        self._max_words = max_words
        self._max_ids = max_ids
        self._forget()

    def ids_of(
        self,
        word_lists: pa.ListArray,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
    ) -> pa.ListArray:
        """Return the concatenated token IDs for each word list, calling `encode` only for cache misses."""
        return encode_word_lists(
            word_lists, lambda distinct_words: self._look_up(distinct_words, encode)
        )

    def _look_up(self, distinct_words: pa.Array, encode: Callable) -> pa.ListArray:
        if len(self._words) > self._max_words or len(self._ids.values) > self._max_ids:
            self._forget()
        distinct_words = distinct_words.cast(self._words.type)
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        if len(misses := distinct_words.filter(is_miss := cache_indices < 0)):
            cache_indices[is_miss] = np.arange(len(misses)) + len(self._ids)
            batches = (
                misses[start : start + _WORDS_PER_BATCH].to_pylist()
                for start in range(0, len(misses), _WORDS_PER_BATCH)
            )
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    *[pa.array(encode(batch), self._ids.type) for batch in batches],
                ]
            )
            self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
