"""Daily data quality gate. Checks run in order, because test results on stale data are not meaningful."""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.quality.freshness import stale_symbols, low_coverage_symbols
from chandlery.quality.model_tests import check_models, daily_test_results
from chandlery.session import materialize
from chandlery.sources.history import FULL_SCOPE, CandleHistory, Scope, open_history

log = logging.getLogger(__name__)

MAX_ROWS_IN_ERROR = 20


class QualityError(ValueError):
    """Raised when a data quality check finds failing rows."""


class QualityCheck(NamedTuple):
    """A named check, with its failing rows and an expression for the number of violations per row."""

    name: str
    offenders: DataFrame
    violations: Column


def build_quality_checks(history: CandleHistory) -> list[QualityCheck]:
    """Build the checks in execution order. They share one scan of the candles, aggregated by market and day."""
    daily_df = materialize(daily_test_results(history))
    return [
        QualityCheck("freshness", stale_symbols(daily_df, history.now_ms), F.lit(1)),
        QualityCheck(
            "model_tests",
            check_models(history, daily_df).where(~F.col("passed")),
            F.col("failed_rows"),
        ),
        QualityCheck(
            "row_count", low_coverage_symbols(daily_df, "recent_minutes"), F.lit(1)
        ),
    ]


def require_no_rows(name: str, failing_df: DataFrame) -> None:
    """Raise a `QualityError` with the check name and sample rows if `failing_df` is not empty."""
    samples = [
        row_json
        for (row_json,) in failing_df.select(F.to_json(F.struct("*"))).take(
            MAX_ROWS_IN_ERROR + 1
        )
    ]
    if samples:
        suffix = " and more" if len(samples) > MAX_ROWS_IN_ERROR else ""
        raise QualityError(
            f"check '{name}' failed on {', '.join(samples[:MAX_ROWS_IN_ERROR])}{suffix}"
        )
    log.info("check '%s' passed", name)


def enforce_quality(history: CandleHistory) -> None:
    """Run the checks in order and raise a `QualityError` on the first failure."""
    for check in build_quality_checks(history):
        require_no_rows(check.name, check.offenders)


def data_quality_run(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report the violation count and status (passed, failed or blocked) of each quality gate check."""
    checks = build_quality_checks(open_history(spark, data_dir, scope))
    violations_df = reduce(
        DataFrame.union,
        [
            check.offenders.select(
                F.lit(check.name).alias("name"), check.violations.alias("count")
            )
            for check in checks
        ],
    )
    steps, is_blocked = [], F.lit(False)
    for step_no, check in enumerate(checks, start=1):
        violation_count = F.zeroifnull(
            F.sum(F.when(F.col("name") == check.name, F.col("count")))
        )
        status = (
            F.when(is_blocked, "blocked")
            .when(violation_count > 0, "failed")
            .otherwise("passed")
        )
        steps.append(
            F.struct(F.lit(step_no), F.lit(check.name), violation_count, status)
        )
        is_blocked |= violation_count > 0
    report = violations_df.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
    return report.toDF("step_no", "check_name", "violations", "status")
