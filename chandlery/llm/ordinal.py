"""Ordinal regression: fit a cumulative-link (proportional odds) model on a bounded sample of sparse rows."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from chandlery.llm.batches import lengths_to_offsets, split_ranges_by_weight

_CELLS_PER_BATCH = 1 << 17
_PRIOR_ROWS = 100


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        sums = np.zeros(len(self.offsets) - 1)
        for rows, entries in self._blocks():
            terms = self.values[entries] * weights.take(self.columns[entries])
            sums[rows] = np.add.reduceat(
                terms, self.offsets[rows] - entries.start, dtype=np.float64
            )
        return sums

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the rows, weighted by `row_weights`."""
        total = np.zeros(self.width)
        for rows, entries in self._blocks():
            entry_weights = np.repeat(
                row_weights[rows], self.offsets[rows + 1] - self.offsets[rows]
            )
            np.add.at(
                total, self.columns[entries], self.values[entries] * entry_weights
            )
        return total

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return the submatrix of the columns selected by `column_mask`."""
        entries = np.flatnonzero(column_mask[self.columns])
        offsets = np.searchsorted(entries, self.offsets)
        column_map = lengths_to_offsets(column_mask).astype(np.int32)
        return SparseRows(
            offsets,
            column_map[self.columns[entries]],
            self.values[entries],
            column_map[-1],
        )

    def _blocks(self) -> list[tuple[np.ndarray, slice]]:
        """Split the non-empty rows into blocks that fit the CPU cache, as (row indices, entry slice) pairs."""
        nonempty_rows = np.flatnonzero(lengths := np.diff(self.offsets))
        blocks = [
            nonempty_rows[start:end]
            for start, end in split_ranges_by_weight(
                lengths[nonempty_rows], _CELLS_PER_BATCH
            )
        ]
        return [
            (rows, slice(self.offsets[rows[0]], self.offsets[rows[-1] + 1]))
            for rows in blocks
        ]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_cumulative_link(
    features: SparseRows,
    labels: np.ndarray,
    num_grades: int,
    penalty: float = 0.001,
    num_passes: int = 4,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and `num_grades` - 1 ordered thresholds by maximum likelihood with a ridge penalty.

    The first pass penalises features with higher chi-squared scores less, and later passes do the same for features
    with larger previous weights. This reweighting approximates a lasso, which can select the few informative words
    out of a million from only a few hundred ratings. Grades missing from the labels get probability 0. If there are no
    labels, the highest grade gets probability 1.
    """
    observed_grades, ranks = (
        np.unique(labels, return_inverse=True)
        if len(labels)
        else (np.array([num_grades - 1]), labels)
    )
    active = np.arange(features.width)
    weights = np.zeros(features.width)
    cuts = np.zeros(len(observed_grades) - 1)
    for pass_index in range(num_passes if len(observed_grades) > 1 else 0):
        scales = (
            np.sqrt(np.abs(weights[active]))
            if pass_index
            else _chi_squared_scores(features, ranks)
        )
        is_selected = scales > 0.02 * scales.max(initial=0)
        features = features.only(is_selected)
        active = active[is_selected]
        scales = scales[is_selected]
        initial_params = np.concatenate([cuts, weights[active] / scales])
        cuts, scaled_weights = np.split(
            _minimise_lbfgs(
                _make_objective(features, ranks, scales, penalty), initial_params
            ),
            [len(cuts)],
        )
        weights[:] = 0
        weights[active] = scaled_weights * scales
    bounds = np.concatenate([[-np.inf], _cuts_to_thresholds(cuts), [np.inf]])
    return weights, bounds[np.searchsorted(observed_grades, np.arange(1, num_grades))]


def _chi_squared_scores(features: SparseRows, ranks: np.ndarray) -> np.ndarray:
    """Score the association between each feature's presence and the grade: chi-squared in excess of chance, per row."""
    presence = SparseRows(
        features.offsets,
        features.columns,
        np.broadcast_to(np.float32(1), features.columns.shape),
        features.width,
    )
    feature_counts = presence.weighted_sum(np.ones(len(ranks)))
    grade_priors = np.bincount(ranks) / len(ranks)
    chi_squared = sum(
        (presence.weighted_sum((ranks == rank).astype(float)) - prior * feature_counts)
        ** 2
        / (prior * feature_counts + 1)
        for rank, prior in enumerate(grade_priors)
    )
    return np.maximum(chi_squared - len(grade_priors), 0) / (
        feature_counts + _PRIOR_ROWS
    )


def _cuts_to_thresholds(cuts: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then the log of each gap) to ordered thresholds."""
    return np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:].clip(-30, 30))]))


def _make_objective(
    features: SparseRows, ranks: np.ndarray, scales: np.ndarray, penalty: float
) -> Callable:
    """Build a function mapping the cuts and scaled weights to the penalised negative log-likelihood and its gradient."""

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        cuts, scaled_weights = np.split(params, [len(params) - len(scales)])
        bounds = np.concatenate([[-np.inf], _cuts_to_thresholds(cuts), [np.inf]])
        scores = features.times(scaled_weights * scales)
        logit_below = bounds[ranks] - scores
        logit_above = scores - bounds[ranks + 1]
        gaps = np.diff(bounds).clip(1e-12, 50)[ranks]
        loss = (
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(-np.expm1(-gaps))
        ).sum()

        prob_below = sigmoid(logit_below)
        prob_above = sigmoid(logit_above)
        gap_term = 1 / np.expm1(gaps)
        grad_bounds = np.bincount(
            ranks, prob_below + gap_term, len(bounds)
        ) - np.bincount(ranks + 1, prob_above + gap_term)
        grad_cuts = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.diff(bounds[1:-1])]
        )
        grad_weights = (
            features.weighted_sum(prob_above - prob_below) * scales
            + penalty * scaled_weights
        )
        return loss + penalty / 2 * scaled_weights @ scaled_weights, np.concatenate(
            [grad_cuts, grad_weights]
        )

    return evaluate


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_iter: int = 60, history_size: int = 6
) -> np.ndarray:
    """Minimise `objective` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    for _ in range(max_iter):
        step = -_newton_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= 1e-7 * loss:
            break
        if (grad_delta := trial[1] - gradient) @ step > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
