"""A per-task SentencePiece model that builds the lattice and computes each chunk's transfer matrix and backtrace.

For a unigram model, the best path is the one with the highest sum of piece scores. A BPE model can use the same
lattice, because a sequence of pieces is the BPE encoding of its text if and only if each adjacent pair is the encoding
of its own text. All other transitions score negative infinity, so the only remaining path gives the same ids as
applying BPE merges to the full text.
"""

import re
from collections.abc import Callable
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from chandlery.llm.batches import WordCache
from chandlery.llm.lattice import START_STATE, Lattice, State, TransferMatrix

SPACE = "▁"
_WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
_CACHE_SIZE = 1 << 17


class SentencePieceModel:
    """A unigram or BPE model with byte fallback, loaded from the bytes of a model file."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if not trainer.byte_fallback or any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces
        ):
            raise ValueError(
                "the model must have byte fallback, and neither user-defined nor unused pieces"
            )
        self.normalise = SentencePieceProcessor(model_proto=model_bytes).normalize
        normalizer.precompiled_charsmap = b""
        normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
        self._verbatim = SentencePieceProcessor(model_proto=model.SerializeToString())

        piece_ids = {
            piece.piece: index
            for index, piece in enumerate(model.pieces)
            if piece.type == piece.NORMAL
        }
        self._ids_of = partial(
            _ids_of,
            piece_ids,
            [self._verbatim.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
        )
        self._splits_at_words = not any(map(_WORD_START.search, piece_ids))
        self.longest_piece = max(map(len, piece_ids))
        is_valid_pair = lru_cache(_CACHE_SIZE)(
            partial(_encodes_independently, self._verbatim, self._ids_of)
        )
        self._lattice = Lattice(
            {piece: model.pieces[index].score for piece, index in piece_ids.items()},
            (
                is_valid_pair
                if trainer.model_type == trainer.BPE
                else lambda first, second: True
            ),
        )
        self._cache = WordCache(_CACHE_SIZE)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode full texts as token ids."""
        return self._encode_words([self.normalise(text) for text in texts])

    def transfer(self, window: str, start: int, end: int) -> TransferMatrix:
        """Compute the transfer matrix of the normalised text `window[start:end]`, up to an additive constant.

        All paths converge at a word boundary, so only the text before the first boundary and after the last one
        distinguishes states.
        """
        best_paths = self._lattice.best_paths
        entry_states = self._lattice.entries(window, start)
        if word_bounds := self._inner_words(window, start, end):
            head_scores = {
                a: max(paths.values())[0]
                for a in entry_states
                if (paths := best_paths(window, start, a, word_bounds[0]))
            }
            tail_paths = best_paths(window, word_bounds[1], START_STATE, end)
            return {
                (a, b): head + tail
                for a, head in head_scores.items()
                for b, (tail, _) in tail_paths.items()
            }
        return {
            (a, b): score
            for a in entry_states
            for b, (score, _) in best_paths(window, start, a, end).items()
        }

    def backtrace(
        self, window: str, start: int, end: int, entry_state: State, exit_state: State
    ) -> list[int]:
        """Return the ids of the pieces starting in `window[start:end]` on the best path between the given states.

        Complete words in the middle are encoded identically on every path, so they are read from the cache.
        """
        best_paths = self._lattice.best_paths
        if word_bounds := self._inner_words(window, start, end):
            _, head = max(
                best_paths(window, start, entry_state, word_bounds[0]).values()
            )
            middle = self._encode_words([window[word_bounds[0] : word_bounds[1]]])
            _, tail = best_paths(window, word_bounds[1], START_STATE, end)[exit_state]
            return [
                *self._ids_of(head),
                *middle.values.to_numpy().tolist(),
                *self._ids_of(tail),
            ]
        return self._ids_of(best_paths(window, start, entry_state, end)[exit_state][1])

    def _encode_words(self, normalised: list[str]) -> pa.ListArray:
        """Encode texts, splitting at boundaries no piece can cross: before each space that follows a non-space."""
        if self._splits_at_words:
            normalised = [
                text.replace(SPACE, f" {SPACE}").replace(f"{SPACE} ", SPACE)
                for text in normalised
            ]
        words = pc.split_pattern(pa.array(normalised, pa.string()), " ")
        return self._cache.ids_of(words, partial(self._verbatim.encode, num_threads=1))

    def _inner_words(self, window: str, start: int, end: int) -> tuple[int, int] | None:
        word_starts = [
            match.start() for match in _WORD_START.finditer(window, start, end)
        ]
        return (
            (word_starts[0], word_starts[-1])
            if word_starts and self._splits_at_words
            else None
        )


def _encodes_independently(
    processor: SentencePieceProcessor, ids_of: Callable, first: str, second: str
) -> bool:
    return processor.encode(first + second) == ids_of([first, second])


def _ids_of(
    piece_ids: dict[str, int], byte_ids: list[int], pieces: list[str]
) -> list[int]:
    """Map pieces to token ids, using byte fallback for out-of-vocabulary characters."""
    ids = []
    for piece in pieces:
        ids += (
            [piece_ids[piece]]
            if piece in piece_ids
            else [byte_ids[byte] for byte in piece.encode()]
        )
    return ids
