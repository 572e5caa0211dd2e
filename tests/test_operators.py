"""Tests that compare the skew-handling operators with naive reference implementations."""

import random
import statistics
from itertools import combinations, pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chandlery.functions.times import DAY, MINUTE, floor_to_period
from chandlery.operators.components import component_roots
from chandlery.operators.correlation import cluster_by_correlation, correlation_matrix
from chandlery.operators.gaps import find_minute_gaps
from chandlery.operators.joins import join_as_of, join_salted
from chandlery.operators.ranking import median_per_key, number_rows
from chandlery.operators.windows import SlicedWindow
from tests.support import assert_same_rows, collect_map, collect_dicts, values

SERIES_SCHEMA = "group string, name string, values array<double>, group_size long"


@pytest.fixture(scope="module")
def points():
    """Return rows for a hot key, a sparse key and a single-row key, with negative and positive times and many tied values."""
    rng = random.Random(5)
    times_by_key = {
        "hot": rng.sample(range(-500, 1_500), 900),
        "sparse": rng.sample(range(10**6), 40),
        "single": [7],
    }
    return [
        (key, time, float(rng.randrange(25)))
        for key in times_by_key
        for time in times_by_key[key]
    ]


@pytest.fixture(scope="module")
def frame(spark, points):
    return spark.createDataFrame(points, "key string, time long, value double")


@pytest.mark.parametrize("widths", [[50], [400, 10]])
def test_trailing_aggregates_match_unsliced_window(frame, widths):
    reference_window = Window.partitionBy("key").orderBy("time").rowsBetween(-3, -1)
    expected_df = frame.withColumns(
        {
            "mean": F.avg("value").over(reference_window),
            "trailing_rows": F.count("*").over(reference_window),
        }
    )
    sliced_window = SlicedWindow(
        ["key"], ["time"], [floor_to_period("time", width) for width in widths]
    )
    actual_df = sliced_window.with_trailing(frame, 3, {"mean": F.avg("value")})
    assert_same_rows(collect_dicts(actual_df), collect_dicts(expected_df))


def test_min_of_preceding_rows_matches_unsliced_window(frame):
    trending_df = frame.withColumn("value", F.col("value") + F.col("time"))
    reference_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sliced_window = SlicedWindow(
        ["key"], [F.desc("time")], [-floor_to_period("time", 50)]
    )
    actual_df = sliced_window.with_earlier_min(trending_df, "value", "least")
    assert_same_rows(
        collect_dicts(actual_df),
        collect_dicts(
            trending_df.withColumn("least", F.min("value").over(reference_window))
        ),
    )


def test_as_of_join_finds_latest_fact_within_tolerance(spark, frame, points):
    tolerance = 3
    probes = [
        (key, time) for key in ("hot", "single", "unknown") for time in range(-110, 310)
    ]
    joined_df = join_as_of(
        spark.createDataFrame(probes, "key string, time long"),
        frame,
        ["key"],
        "time",
        tolerance,
        "fact",
    )
    expected = [
        (
            key,
            time,
            max(
                (t for k, t, _ in points if k == key and time - tolerance < t <= time),
                default=None,
            ),
        )
        for key, time in probes
    ]
    assert values(joined_df, "key", "time", "fact.time") == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, frame, how):
    labels_df = spark.createDataFrame(
        [("hot", 1), ("single", 2), ("unused", 3), (None, 4)], "key string, label int"
    )
    joined_df = join_salted(frame, labels_df, ["key"], "time", how)
    assert_same_rows(
        collect_dicts(joined_df), collect_dicts(frame.join(labels_df, "key", how))
    )


@pytest.fixture
def many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_span_partitions_and_give_exact_medians(frame, points, many_tasks):
    numbered_df = number_rows(frame, ["key", "value", "time"], "number")
    sorted_rows = sorted((key, value, time) for key, time, value in points)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert values(numbered_df, "number", "key", "value", "time") == [
        (n, *row) for n, row in enumerate(sorted_rows, 1)
    ]
    assert collect_map(
        median_per_key(numbered_df, ["key"], "value", "number", "median"),
        "key",
        "median",
    ) == {
        key: statistics.median(value for k, _, value in points if k == key)
        for key in ("hot", "sparse", "single")
    }


def test_finds_gaps_across_day_boundaries(spark):
    times = random.Random(2).choices(range(0, 3 * DAY, 20_000), k=2_000) + [
        9 * DAY - MINUTE,
        9 * DAY,
    ]
    df = spark.createDataFrame(
        [("a", time) for time in times] + [("b", 0)], "key string, time long"
    )
    minutes = sorted({time - time % MINUTE for time in times})
    expected = [
        ("a", prev_ms + MINUTE, next_ms)
        for prev_ms, next_ms in pairwise(minutes)
        if next_ms - prev_ms > MINUTE
    ]
    assert (
        values(find_minute_gaps(df, ["key"], "time"), "key", "start_ms", "end_ms")
        == expected
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *[(200, leaf) for leaf in range(100, 130)],
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    roots_df = component_roots(spark.createDataFrame(edges, "a long, b long"))
    assert values(roots_df, "node", "root") == sorted(
        (n, min(members)) for n, members in components.items() if n != min(members)
    )


def test_tiled_correlation_matrix_matches_numpy(spark):
    series = {
        f"s{n:02}": row
        for n, row in enumerate(np.random.default_rng(1).normal(size=(11, 8)).tolist())
    }
    rows = [("big", name, row, 12) for name, row in series.items()]
    rows += [
        ("big", "flat", [0.1] * 8, 12),
        ("short", "x", [1.0], 1),
        ("none", "y", [], 1),
    ]
    cells = correlation_matrix(
        spark.createDataFrame(rows, SERIES_SCHEMA), max_length=10, block_size=3
    ).collect()
    correlations = {(cell.name_a, cell.name_b): cell.correlation for cell in cells}
    assert len(cells) == len(correlations) == 12 * 12 + 2
    for a, b in product(series, series):
        assert correlations.pop((a, b)) == pytest.approx(
            np.corrcoef(series[a], series[b])[0, 1]
        )
    assert set(correlations.values()) == {None}


def test_correlation_matrix_rejects_series_over_max_length(spark):
    series_df = spark.createDataFrame(
        [("group", "long", [1.0, 2.0, 4.0], 1)], SERIES_SCHEMA
    )
    with pytest.raises(Exception, match="longer than 2"):
        correlation_matrix(series_df, max_length=2).collect()


def test_tiled_clustering_matches_pairwise_reference(spark):
    rng = np.random.default_rng(4)
    drifting_series = np.cumsum(
        rng.normal(scale=0.6, size=(12, 20)), axis=0
    ) + rng.normal(size=20)
    correlated_series = rng.normal(size=20) + rng.normal(scale=0.3, size=(9, 20))
    samples = np.vstack([drifting_series, correlated_series, rng.normal(size=(6, 20))])
    samples[rng.random(samples.shape) < 0.2] = np.nan
    samples = pd.DataFrame(
        samples.T, columns=[f"s{n:02}" for n in rng.permutation(len(samples))]
    )
    samples = samples.assign(flat=0.3, none=np.nan)
    correlations = samples.corr(min_periods=10)
    edges = [
        (a, b) for a, b in combinations(samples, 2) if correlations.loc[a, b] >= 0.8
    ]
    components = reference_components(samples, edges)
    rows = [
        (
            "g",
            name,
            [None if np.isnan(v) else v for v in samples[name]],
            samples.shape[1],
        )
        for name in samples
    ]
    clusters_df = cluster_by_correlation(
        spark.createDataFrame(rows, SERIES_SCHEMA), 0.8, 10, block_size=5
    )
    assert max(map(len, components.values())) > 5
    assert values(clusters_df, "name", "root", "cluster_size", "link_count") == sorted(
        (name, min(members), len(members), sum(name in edge for edge in edges))
        for name, members in components.items()
    )
