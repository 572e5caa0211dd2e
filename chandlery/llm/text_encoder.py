"""Executor-side encoding of text to token IDs using a `tokenizers` definition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from chandlery.llm.batches import WordCache, flat, encode_word_lists, split_words

_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 256
# These letters normalise to letters. Some others end in a combining mark, which gets grouped with the punctuation.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PROBE = f" A\tb\nc\vd\fe\rF.  g, {string.ascii_uppercase}\n"
_PROBE_PARTS = [*"abcdef.g,", string.ascii_lowercase]


class TextEncoder:
    """Encodes texts, using a per-word cache when that gives the same result as encoding the full text.

    Caching requires a tokenizer that drops whitespace, lowercases, and splits a trailing period or comma from a word.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._cache = None
        if tokenizer.normalizer and tokenizer.pre_tokenizer:
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(_PROBE)
            )
            if [part for part, _ in parts] == _PROBE_PARTS:
                # Add a separator token that no word can contain, so many words can be encoded in one call.
                tokenizer.add_tokens([AddedToken("\n", normalized=False)])
                self._cache = WordCache()
                # Disable the model's own cache: it is redundant, and the worker retains its memory after each task.
                if hasattr(tokenizer.model, "_resize_cache"):
                    tokenizer.model._resize_cache(0)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each full text, without adding special tokens."""
        if self._cache:
            return encode_word_lists(split_words(texts), self._encode_by_stem)
        return self._encode_whole(texts.to_pylist())

    def _encode_by_stem(self, words: pa.Array) -> pa.ListArray:
        """Encode stems and trailing punctuation separately, so `Word`, `word,` and `word.` share a cache entry."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        last_chars = pc.utf8_slice_codeunits(words, -1)
        stems = pc.if_else(is_plain, pc.utf8_lower(pc.ascii_rtrim(words, ".,")), words)
        punctuation = pc.if_else(
            pc.and_not(is_plain, pc.utf8_is_alpha(last_chars)), last_chars, ""
        )
        interleaved = pa.concat_arrays([stems, punctuation]).take(
            np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        )
        pairs = pa.ListArray.from_arrays(
            np.arange(0, len(interleaved) + 1, 2), interleaved
        )
        return self._cache.ids_of(pairs, self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode each word, skipping normalisation and pre-tokenization for words containing only a-z."""
        is_simple = np.array(
            [word.isascii() and word.isalpha() and word.islower() for word in words]
        )
        simple_words, others = (
            np.array(words, object)[mask].tolist() for mask in (is_simple, ~is_simple)
        )
        tokenized = map(self._tokenizer.model.tokenize, simple_words)
        simple_ids = pa.array(
            [[token.id for token in tokens] for tokens in tokenized], _IDS_TYPE
        )

        batches = [
            "\n".join(others[i : i + _WORDS_PER_CALL]) + "\n"
            for i in range(0, len(others), _WORDS_PER_CALL)
        ]
        ids, _ = flat(self._encode_whole(batches))
        is_end = ids == self._tokenizer.token_to_id("\n")
        other_ids = pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(is_end) - np.arange(len(others))), ids[~is_end]
        )
        indices = (
            np.where(
                is_simple, is_simple.cumsum(), len(simple_words) + (~is_simple).cumsum()
            )
            - 1
        )
        return pa.concat_arrays([simple_ids, other_ids]).take(indices)

    def _encode_whole(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [encode([text], add_special_tokens=False)[0].ids for text in texts],
            _IDS_TYPE,
        )
