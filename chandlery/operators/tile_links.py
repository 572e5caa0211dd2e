"""Per-tile matrix operations for `cluster_by_correlation`. Runs on executors, so it must not import this package."""

from collections.abc import Callable

import numpy as np
import pandas as pd

# A variance this small relative to the sum of squares is floating-point error, so the series is treated as constant.
_VARIANCE_TOLERANCE = 1e-12


def make_tile_linker(
    threshold: float, min_overlap: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return an `applyInPandas` function that links the correlated series within a tile.

    For each series it outputs `link_count` and `anchor`, the smallest name in its connected component in that tile.
    """

    def link_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("name", ignore_index=True)
        values = np.stack(tile["values"].to_numpy()).astype(float)
        rows = np.flatnonzero(tile["block"] == tile["row_block"])
        columns = np.flatnonzero(tile["block"] == tile["column_block"])
        adjacency = np.zeros((len(tile), len(tile)), dtype=bool)
        adjacency[np.ix_(rows, columns)] = _correlation_mask(
            values[rows], values[columns], threshold, min_overlap
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        local_roots = tile["name"].to_numpy()[_label_components(adjacency)]
        return tile[["group", "name"]].assign(
            anchor=local_roots, link_count=adjacency.sum(axis=1)
        )

    return link_tile


def _mean_center(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred series with missing values set to 0, and a mask of the non-missing values."""
    is_present = ~np.isnan(values)
    mean = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        is_present.sum(axis=1, keepdims=True), 1
    )
    return np.where(is_present, values - mean, 0.0), is_present.astype(float)


def _correlation_mask(
    left: np.ndarray, right: np.ndarray, threshold: float, min_overlap: int
) -> np.ndarray:
    (x, mask_x), (y, mask_y) = _mean_center(left), _mean_center(right)
    overlap = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = overlap * ((x * x) @ mask_y.T)
    sum_sq_y = overlap * (mask_x @ (y * y).T)
    variance_x = sum_sq_x - sum_x**2
    variance_y = sum_sq_y - sum_y**2
    covariance = overlap * (x @ y.T) - sum_x * sum_y
    has_variance = (variance_x > _VARIANCE_TOLERANCE * sum_sq_x) & (
        variance_y > _VARIANCE_TOLERANCE * sum_sq_y
    )
    return (
        (overlap >= min_overlap)
        & has_variance
        & (covariance >= threshold * np.sqrt(np.abs(variance_x * variance_y)))
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
