"""Viterbi decoding over a lattice of subword pieces, using max-plus algebra to combine adjacent chunks.

The state at a chunk boundary is the piece covering the preceding character, stored as (start, end) offsets relative to
the boundary. A chunk's transfer matrix holds the best score from each state at its left boundary to each state at its
right boundary. The matrix is sparse; missing entries represent negative infinity.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

State = tuple[int, int]
TransferMatrix = dict[tuple[State, State], float]
Path = tuple[float, list[str]]

START_STATE: State = (0, 0)
_UNKNOWN_PENALTY = 10.0


class Lattice:
    """Segmentation lattice defined by piece scores and a transition predicate, where "" means no previous piece.

    Out-of-vocabulary characters become single-character pieces that score lower than any known piece.
    """

    def __init__(
        self, scores: Mapping[str, float], may_follow: Callable[[str, str], bool]
    ):
        self._scores = scores
        self._may_follow = may_follow
        self._prefixes = {
            piece[:end] for piece in scores for end in range(2, len(piece) + 1)
        }
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY

    def entries(self, text: str, boundary: int) -> list[State]:
        """Return all states at `boundary`, assuming `text` starts less than one piece length before it."""
        states = [
            (start - boundary, start + len(piece) - boundary)
            for start in range(boundary)
            for piece in self._pieces_at(text, start)
            if start + len(piece) >= boundary
        ]
        return states or [START_STATE]

    def best_paths(
        self, text: str, left: int, entry_state: State, right: int
    ) -> dict[State, Path]:
        """Return the score and pieces of the best path from `entry_state` at `left` to each state at `right`."""
        start_node = (
            left + entry_state[1],
            text[left + entry_state[0] : left + entry_state[1]],
        )
        trellis: dict[int, dict[str, tuple[float, str]]] = defaultdict(dict)
        trellis[start_node[0]][start_node[1]] = (0.0, "")
        for start in range(start_node[0], right):
            if predecessors := trellis.get(start):
                for piece in self._pieces_at(text, start):
                    for prev_piece, (score, _) in predecessors.items():
                        if self._may_follow(prev_piece, piece):
                            end_nodes, total = trellis[
                                start + len(piece)
                            ], score + self._scores.get(piece, self._unknown)
                            if piece not in end_nodes or total > end_nodes[piece][0]:
                                end_nodes[piece] = (total, prev_piece)

        def backtrace(end: int, piece: str) -> list[str]:
            pieces = []
            while (end, piece) != start_node:
                pieces.append(piece)
                end, piece = end - len(piece), trellis[end][piece][1]
            return pieces[::-1]

        return {
            (end - len(piece) - right, end - right): (score, backtrace(end, piece))
            for end, end_nodes in trellis.items()
            if end >= right
            for piece, (score, _) in end_nodes.items()
        }

    def _pieces_at(self, text: str, start: int) -> Iterator[str]:
        yield text[start]
        for end in range(start + 2, len(text) + 1):
            if (piece := text[start:end]) not in self._prefixes:
                return
            if piece in self._scores:
                yield piece


def max_plus_product(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    """Combine the transfer matrices of two adjacent segments using the associative max-plus product."""
    successors = defaultdict(list)
    for (mid, dst), score in right.items():
        successors[mid].append((dst, score))
    product: TransferMatrix = {}
    for (src, mid), score in left.items():
        for dst, right_score in successors[mid]:
            product[src, dst] = max(
                score + right_score, product.get((src, dst), float("-inf"))
            )
    return product


def boundary_states(matrices: Sequence[TransferMatrix]) -> list[tuple[State, State]]:
    """Return each chunk's entry and exit state on the best path through all chunks.

    The up-sweep multiplies adjacent matrices pairwise until one remains. The down-sweep then splits its best entry.
    """
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        levels.append(
            [
                max_plus_product(*level[i : i + 2]) if i + 1 < len(level) else level[i]
                for i in range(0, len(level), 2)
            ]
        )
    (root,) = levels.pop()
    state_pairs = [max(sorted(root), key=root.get)]
    for level in reversed(levels):
        state_pairs = [
            pair
            for i, endpoints in enumerate(state_pairs)
            for pair in _split_boundary_states(endpoints, *level[2 * i : 2 * i + 2])
        ]
    return state_pairs


def _split_boundary_states(
    endpoints: tuple[State, State],
    left: TransferMatrix,
    right: TransferMatrix | None = None,
) -> list[tuple[State, State]]:
    if right is None:
        return [endpoints]
    src, dst = endpoints
    _, mid = max(
        (score + right[mid, dst], mid)
        for (entry_state, mid), score in left.items()
        if entry_state == src and (mid, dst) in right
    )
    return [(src, mid), (mid, dst)]
