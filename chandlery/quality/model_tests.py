"""Not-null and accepted-values tests for the models. All tests for a model run in a single pass."""

from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.times import DAY
from chandlery.models.candles import candle_facts
from chandlery.sources.files import write_manifest, read_latest_manifest
from chandlery.sources.history import FULL_SCOPE, CandleHistory, Scope, open_history
from chandlery.sources.tables import Table

# Timeframes supported by the models.
ACCEPTED_TIMEFRAMES = (
    "1m",
    "3m",
    "5m",
    "15m",
    "30m",
    "1h",
    "2h",
    "4h",
    "6h",
    "12h",
    "1d",
)


@dataclass(frozen=True)
class ColumnRule:
    """A not-null test on a column, or an accepted-values test if `accepted` is set."""

    column: str
    accepted: tuple = ()

    @property
    def name(self) -> str:
        return "accepted_values" if self.accepted else "not_null"

    def is_broken(self) -> Column:
        """Return a predicate matching rows that fail the test. Nulls pass an accepted-values test."""
        value = F.col(self.column)
        return (
            value.isNotNull() & ~value.isin(*self.accepted)
            if self.accepted
            else value.isNull()
        )


MODEL_RULES = {
    "stg_klines": (
        *map(ColumnRule, ("open_time", "exchange", "symbol", "timeframe")),
        *map(ColumnRule, ("high_price", "low_price", "close_price", "volume")),
        ColumnRule("timeframe", ACCEPTED_TIMEFRAMES),
    ),
    "fact_candles": (
        *map(ColumnRule, ("open_time", "exchange", "symbol", "price_change_pct")),
        ColumnRule("is_bullish", (0, 1)),
    ),
    "mart_volatility": tuple(map(ColumnRule, ("window_start", "exchange", "symbol"))),
}
_CANDLE_MODELS = ("stg_klines", "fact_candles")


def fails_any_test(model: str) -> Column:
    """Return a predicate matching rows that fail any test of `model`."""
    return reduce(
        lambda acc, rule: acc | rule.is_broken(),
        MODEL_RULES.get(model, ()),
        F.lit(False),
    )


def check_model(model: str, df: DataFrame) -> DataFrame:
    """Run the tests of `model` and return one row per test with its checked and failed row counts."""
    return _aggregate_test_results(
        df,
        [
            (model, rule, F.count("*"), F.count_if(rule.is_broken()))
            for rule in MODEL_RULES[model]
        ],
    )


def count_stored_failures(model: str, table: Table, manifest_dir: str) -> Counter:
    """Count failing rows per test across an entire stored model, omitting tests with no failures.

    Counts are cached per partition in a manifest, so a partition is only rescanned if it or the rules have changed.
    """
    rules = {f"{rule.name} on {rule.column}": rule for rule in MODEL_RULES[model]}
    revisions = table.revisions()
    manifest = read_latest_manifest(table.spark, manifest_dir)
    tested_revisions = (
        manifest["revisions"] if manifest.get("rules") == repr(rules) else {}
    )
    unchanged = {
        partition
        for partition, revision in revisions.items()
        if tested_revisions.get(partition) == revision
    }
    failures = {
        partition: counts
        for partition, counts in manifest.get("failures", {}).items()
        if partition in unchanged
    }
    if changed := revisions.keys() - unchanged:
        failing_df = table.read(partitions=changed if unchanged else None).where(
            fails_any_test(model)
        )
        counts_df = failing_df.groupBy(table.partition_name()).agg(
            *[F.count_if(r.is_broken()) for r in rules.values()]
        )
        failures |= {
            partition: +Counter(dict(zip(rules, counts)))
            for partition, *counts in counts_df.collect()
        }
        state = {"rules": repr(rules), "revisions": revisions, "failures": failures}
        write_manifest(
            table.spark,
            manifest_dir,
            {"number": manifest.get("number", 0) + 1, **state},
        )
    return sum(map(Counter, failures.values()), Counter())


def daily_test_results(history: CandleHistory) -> DataFrame:
    """Aggregate candle counts, staging and fact test failures, and minute candle metrics by market and day.

    `open_ms` is the open time of the latest minute candle; `recent_minutes` counts minute candles in the last 24 hours.
    """
    minute_open_ms = F.when(F.col("timeframe") == "1m", F.col("open_ms"))
    failures = [
        F.array(*[F.count_if(rule.is_broken()) for rule in MODEL_RULES[m]]).alias(m)
        for m in _CANDLE_MODELS
    ]
    return (
        candle_facts(history.candles(), "open_ms")
        .groupBy(*MARKET_KEY, F.col("partition_date").alias("window_start"))
        .agg(
            F.count("*").alias("candles"),
            *failures,
            F.max(minute_open_ms).alias("open_ms"),
            F.count_if(minute_open_ms >= history.now_ms - DAY).alias("recent_minutes"),
        )
    )


def check_models(history: CandleHistory, daily_df: DataFrame) -> DataFrame:
    """Test up-to-date stored models directly, and derive results for the rest from `daily_test_results` output."""
    fresh_models = [
        model
        for model in ("fact_candles", "mart_volatility")
        if history.stale_dates(model) == []
    ]
    tests = [
        (model, rule, F.sum("candles"), F.sum(F.col(model)[index]))
        for model in _CANDLE_MODELS
        for index, rule in enumerate(MODEL_RULES[model])
    ] + [
        (
            "mart_volatility",
            rule,
            F.count("open_ms"),
            F.count_if(F.isnotnull("open_ms") & rule.is_broken()),
        )
        for rule in MODEL_RULES["mart_volatility"]
    ]
    derived_df = _aggregate_test_results(
        daily_df, [test for test in tests if test[0] not in fresh_models]
    )
    return reduce(
        DataFrame.union,
        [check_model(model, history.stored(model)) for model in fresh_models],
        derived_df,
    )


def dq_model_tests(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return all test results for the staging, fact and volatility models."""
    history = open_history(spark, data_dir, scope)
    return check_models(history, daily_test_results(history))


def _aggregate_test_results(
    df: DataFrame, tests: list[tuple[str, ColumnRule, Column, Column]]
) -> DataFrame:
    """Return one result row per test, given as (model, rule, checked count aggregate, failed count aggregate)."""
    results = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("test_name"),
            F.zeroifnull(checked_count).alias("checked_rows"),
            F.zeroifnull(failed_count).alias("failed_rows"),
        )
        for model, rule, checked_count, failed_count in tests
    ]
    results_df = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return results_df.withColumn("passed", F.col("failed_rows") == 0)
