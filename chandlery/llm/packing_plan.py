"""Plan sequence packing from a histogram of chunk lengths. Plan size depends on the capacity, not the corpus size.

Patterns of a few lengths that fill a sequence are enumerated, and their repeat counts are fitted to the histogram
by non-negative least squares (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). The
repeat counts are rounded down, and the remaining chunks are packed using best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 512
MAX_SAME_LENGTH_CHUNKS = 6


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences. `pieces` maps each chunk length to its count per sequence."""

    pieces: Counter
    repeats: int


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, max_classes: int = LENGTH_CLASSES
) -> list[PackingPattern]:
    """Return patterns that cover exactly the chunks in `histogram` (length to count) without exceeding `capacity`.

    Single chunks and pairs that fill a sequence exactly are already optimal, so they are assigned first. The remaining
    lengths are rounded up into at most `max_classes` length classes for the least-squares fit.
    """
    class_width = -(-capacity // max_classes)
    remaining = Counter(histogram)
    patterns = list(_fill_slots([capacity], 1, remaining[capacity], remaining))
    for length in range(1, capacity // 2 + 1):
        patterns += _fill_slots(
            [length, capacity - length], 1, remaining[length], remaining
        )

    scaled_capacity = capacity // class_width
    class_counts = np.bincount(
        [0, *(-(-length // class_width) for length in remaining)],
        [0, *remaining.values()],
        scaled_capacity + 1,
    )[: scaled_capacity + 1]
    pattern_classes, multiplicities = enumerate_patterns(
        np.flatnonzero(class_counts), scaled_capacity
    )
    for index, repeats in sorted(
        fit_repeats(pattern_classes, multiplicities, class_counts).items(),
        key=lambda item: -item[1],
    ):
        slot_sizes = sorted(
            (
                class_width
                * np.repeat(pattern_classes[:, index], multiplicities[:, index])
            ).tolist(),
            reverse=True,
        )
        patterns += _fill_slots(slot_sizes, class_width, int(repeats + 1e-6), remaining)
    return pack_best_fit(+remaining, capacity, patterns)


def enumerate_patterns(
    length_classes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate the patterns of `length_classes` that fill `capacity` exactly.

    A pattern has up to two arbitrary chunks plus up to `MAX_SAME_LENGTH_CHUNKS` chunks of one class. Returns two arrays
    with one column per pattern: its three classes and their multiplicities. Class 0 means no chunk.
    """
    choices = np.concatenate([[0], length_classes])
    first, second = (choices[indices] for indices in np.triu_indices(len(choices)))
    pattern_classes, multiplicities = [], []
    for multiplicity in range(1, MAX_SAME_LENGTH_CHUNKS + 1):
        third, remainder = np.divmod(capacity - first - second, multiplicity)
        is_new = (
            (third > second)
            if multiplicity == 1
            else (third != first) & (third != second)
        )
        is_valid = (remainder == 0) & np.isin(third, length_classes) & is_new
        pattern_classes.append(
            np.stack([first[is_valid], second[is_valid], third[is_valid]])
        )
        multiplicities.append(
            (pattern_classes[-1] > 0) * np.array([[1], [1], [multiplicity]])
        )
    return np.hstack(pattern_classes), np.hstack(multiplicities)


def fit_repeats(
    pattern_classes: np.ndarray, multiplicities: np.ndarray, class_counts: np.ndarray
) -> dict[int, float]:
    """Fit non-negative pattern repeat counts to `class_counts` using the Lawson-Hanson active-set method.

    Each class's residual is weighted by its length, because short chunks are easier to place afterwards. The solution
    uses no more patterns than there are classes, so little is lost to rounding.
    """
    weights = np.arange(len(class_counts)) / len(class_counts)
    entries = multiplicities * weights[pattern_classes]
    target = class_counts * weights
    directions = entries / np.linalg.norm(entries, axis=0)
    active = np.empty(0, int)
    columns = np.empty((0, len(class_counts)))
    repeats = np.empty(0)
    gram_inv = np.empty((0, 0))
    for _ in range(4 * len(class_counts) if pattern_classes.size else 0):
        gains = np.einsum(
            "ij,ij->j", directions, (target - repeats @ columns).take(pattern_classes)
        )
        best = gains.argmax()
        column = np.bincount(
            pattern_classes[:, best], entries[:, best], len(class_counts)
        )
        projection_coeffs = gram_inv @ (columns @ column)
        schur_complement = np.sum((column - projection_coeffs @ columns) ** 2)
        if (
            gains[best] <= 1e-6 * target.max()
            or schur_complement <= 1e-9 * column @ column
        ):
            break
        # Update the inverse Gram matrix incrementally as columns enter and leave the active set.
        border = np.append(projection_coeffs, -1)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            border, border / schur_complement
        )
        active = np.append(active, best)
        columns = np.vstack([columns, column])
        repeats = np.append(repeats, 0)
        while (
            negative := np.flatnonzero(
                (unconstrained := gram_inv @ (columns @ target)) < 0
            )
        ).size:
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            drop_index = negative[step_sizes.argmin()]
            keep_mask = np.arange(len(active)) != drop_index
            gram_inv = (
                gram_inv
                - np.outer(
                    gram_inv[drop_index],
                    gram_inv[drop_index] / gram_inv[drop_index, drop_index],
                )
            )[keep_mask][:, keep_mask]
            active = active[keep_mask]
            columns = columns[keep_mask]
            repeats = (repeats + step_sizes.min() * (unconstrained - repeats))[
                keep_mask
            ]
        repeats = unconstrained
    return dict(zip(active.tolist(), repeats.tolist()))


def pack_best_fit(
    histogram: Mapping[int, int], capacity: int, initial_patterns: list[PackingPattern]
) -> list[PackingPattern]:
    """Add chunks to `initial_patterns` using best-fit decreasing, processing identical sequences in bulk."""
    patterns = list(initial_patterns)
    by_free_space = sorted(
        (capacity - sum(pattern.pieces.elements()), index)
        for index, pattern in enumerate(patterns)
    )
    patterns.append(PackingPattern(Counter(), sum(histogram.values())))
    by_free_space.append((capacity, len(initial_patterns)))
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, index = by_free_space[
                position := bisect_left(by_free_space, (length, 0))
            ]
            chunks, available = patterns[index]
            per_sequence = min(free_space // length, count)
            repeats = min(available, count // per_sequence)
            count -= per_sequence * repeats
            patterns[index] = PackingPattern(chunks, available - repeats)
            if repeats == available:
                del by_free_space[position]
            insort(by_free_space, (free_space - per_sequence * length, len(patterns)))
            patterns.append(
                PackingPattern(chunks + Counter({length: per_sequence}), repeats)
            )
    return [pattern for pattern in patterns if pattern.pieces and pattern.repeats]


def _fill_slots(
    slot_sizes: list[int], class_width: int, repeats: int, remaining: Counter
) -> Iterator[PackingPattern]:
    """Assign exact chunk lengths to a fitted pattern's slots, consuming chunks from `remaining` while available.

    Each slot takes the longest chunk that fits in its own size plus the space left unused by earlier slots.
    """
    while repeats:
        chunks, slack = Counter(), 0
        for slot_size in slot_sizes:
            candidates = (
                length
                for length in range(slot_size + slack, slot_size - class_width, -1)
                if remaining[length] > chunks[length]
            )
            if (length := next(candidates, None)) is None:
                return
            chunks[length] += 1
            slack += slot_size - length
        num_sequences = min(
            repeats, *[remaining[length] // count for length, count in chunks.items()]
        )
        remaining.subtract(
            {length: count * num_sequences for length, count in chunks.items()}
        )
        repeats -= num_sequences
        yield PackingPattern(chunks, num_sequences)
