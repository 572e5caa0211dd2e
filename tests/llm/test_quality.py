import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chandlery.llm.corpus import read_table
from chandlery.llm.ordinal import SparseRows, fit_cumulative_link
from chandlery.llm.quality import fit_quality_model, grade_documents, text_features
from chandlery.llm.queries import document_grades
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)


def make_ratings(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, grade int")


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(14)
    features = rng.random((20_000, 3)) < 0.4
    weights = np.array([2.0, -1.5, 1.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = SparseRows(
        np.append(0, features.sum(axis=1).cumsum()),
        np.nonzero(features)[1],
        np.ones(features.sum()),
        3,
    )
    fitted_weights, fitted_thresholds = fit_cumulative_link(sparse_features, grades, 4)
    assert fitted_weights == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_model_generalizes_to_held_out_documents(spark, data_dir, tmp_path):
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    labels_df.where(~is_held_out).write.parquet(str(tmp_path / "labels.parquet"))
    with_conflicting_columns(read_table(spark, data_dir, "documents")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        document_grades(spark, str(tmp_path))
        .join(labels_df.where(is_held_out), "doc_id")
        .collect()
    )
    low_quality, toxic, clean = (
        [r for r in rows if r.quality * (2 - r.toxic) == grade] for grade in range(3)
    )
    assert np.mean([row.kept for row in clean]) >= 0.95
    assert np.mean([row.kept for row in low_quality]) <= 0.1
    means = [
        np.mean([row.expected_grade for row in group])
        for group in (low_quality, toxic, clean)
    ]
    assert means == sorted(means)


def test_handles_edge_case_rows_and_ratings(spark):
    rng = random.Random(15)
    prefix_by_grade = {0: "$$$ " * 10, 1: "meh " * 5, 3: ""}
    grades = [rng.choice(list(prefix_by_grade)) for _ in range(120)]
    rows = [
        (i, prefix_by_grade[grade] + random_text(rng, 30))
        for i, grade in enumerate(grades)
    ]
    rows += [rows[0], (None, "no id"), *enumerate(EDGE_CASE_TEXTS, 200)]
    docs_df = make_documents(spark, rows)
    ratings = [
        *list(enumerate(grades))[:90],
        (0, 3),
        (1, None),
        (2, 9),
        (None, 0),
        (999, 0),
        (200, 3),
    ]
    graded_rows = grade_documents(
        docs_df,
        fit_quality_model(docs_df, make_ratings(spark, ratings), 4),
        min_grade=1,
    ).collect()
    assert len(graded_rows) == len(rows)
    assert all(
        sum(row.grade_probabilities) == pytest.approx(1)
        and row.grade_probabilities[2] == 0
        for row in graded_rows
    )
    rows_by_id = {row.doc_id: row for row in graded_rows}
    assert [
        (round(rows_by_id[i].expected_grade), rows_by_id[i].kept) for i in range(120)
    ] == [(g, g >= 1) for g in grades]
    assert [rows_by_id[blank_doc_id][1:4] for blank_doc_id in (200, 201, 202)] == [
        (0, 0, False)
    ] * 3


@pytest.mark.parametrize(
    ("rated", "bounds", "grade"),
    [
        ([], {}, 2),
        ([(0, 1)], {}, 1),
        ([(0, 1)], {"sample_features": 3}, 2),
        ([(0, 1)], {"sample_rows": 0}, 2),
    ],
)
def test_single_class_or_empty_sample_predicts_constant_grade(
    spark, rated, bounds, grade
):
    docs_df = make_documents(spark, ["some short text", "another"])
    model = fit_quality_model(docs_df, make_ratings(spark, rated), 3, **bounds)
    assert [
        row.expected_grade for row in grade_documents(docs_df, model).collect()
    ] == [grade, grade]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    assert (
        grade_documents(
            docs_df, fit_quality_model(docs_df, make_ratings(spark, [(1, 0)]), 3)
        ).collect()
        == []
    )


def test_fits_full_sample_without_collecting_all_features_at_once(spark, monkeypatch):
    rng = random.Random(21)
    grades = [rng.randrange(3) for _ in range(60)]
    texts = [
        ("$$$ ", "meh ", "")[grade] * 10 + random_text(rng, rng.randint(100, 600))
        for grade in grades
    ]
    docs_df = make_documents(spark, list(enumerate(texts))[::-1])
    collected_tables = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df) -> pa.Table:
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    model = fit_quality_model(docs_df, make_ratings(spark, enumerate(grades)), 3)
    features = text_features(pa.array(texts))
    weights, thresholds = fit_cumulative_link(features, np.array(grades), 3)
    assert np.array_equal(model.weights, weights) and np.array_equal(
        model.thresholds, thresholds
    )
    assert sum(table.nbytes for table in collected_tables) < features.values.nbytes / 10
