"""Ratio and statistical expressions. Division by zero returns null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from chandlery.functions import ColumnOrName, as_column

# Relative tolerance for floating-point error caused by summation order.
_STDDEV_TOLERANCE = 1e-14


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`."""
    return F.try_divide(part, total) * 100


def pct_change(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the percentage change from `start` to `end`."""
    return percent(as_column(end) - as_column(start), start)


def population_stddev(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the population standard deviation of a group, or over `window` if given.

    Returns exactly 0 for a constant series. Merging partial aggregates can introduce a small rounding error, and
    dividing by that value would make a pegged market look like the largest outlier.
    """
    min_value, max_value, stddev = (
        agg(value).over(window) if window else agg(value)
        for agg in (F.min, F.max, F.stddev_pop)
    )
    return F.when(
        max_value - min_value <= F.abs(max_value) * _STDDEV_TOLERANCE, 0.0
    ).otherwise(stddev)


def zscore(value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName) -> Column:
    """Return the z-score, `(value - mean) / stddev`."""
    return F.try_divide(as_column(value) - as_column(mean), stddev)


def log_return(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return `ln(current / previous)` if both prices are positive, otherwise null."""
    previous = as_column(previous)
    current = as_column(current)
    return F.when((previous > 0) & (current > 0), F.ln(current / previous))


def quantiles(
    value: ColumnOrName, percentiles: Sequence[int], suffix: str
) -> list[Column]:
    """Return approximate percentiles named like `p05_<suffix>`, from one mergeable sketch (rank error <= 0.01%)."""
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return [
        estimates[index].alias(f"p{percentile:02d}_{suffix}")
        for index, percentile in enumerate(percentiles)
    ]
