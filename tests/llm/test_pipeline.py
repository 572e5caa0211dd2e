"""Tests for the corpus pipeline. All data is synthetic, including the email address and low-quality text."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    make_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write 30 clean and 20 low-quality labeled documents plus cases for each stage; return (path, texts by ID)."""
    rng = random.Random(19)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        i: random_text(rng, 60).replace(" ", " " if i < 30 else "### ")
        for i in range(50)
    }
    texts |= {
        100: texts[0],
        101: texts[1] + " appended",
        102: random_text(rng, 40) + " someone@example.org",
        103: None,
    }
    texts |= {104: random_text(rng, 20_000), None: random_text(rng, 50)}
    rows = [(i, text, None, "web", text and len(text)) for i, text in texts.items()]
    with_conflicting_columns(
        spark.createDataFrame([*rows, rows[2]], DOCUMENTS_SCHEMA)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [*[(i, int(i < 30), 0) for i in range(50)], (0, None, None), (None, 0, 1)]
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir), texts


def test_each_stage_processes_previous_stage_output(spark, corpus, monkeypatch):
    corpus_dir, texts = corpus
    outputs = []
    original_store = corpus_pipeline.store
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda *args: outputs.append(original_store(*args)) or outputs[-1],
    )
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()

    expected_ids = set(texts)
    for output_df, dropped_ids in zip(
        outputs, [{*range(30, 50), 103}, {0}, {101}, set()], strict=True
    ):
        expected_ids -= dropped_ids
        assert (
            output_df.dtypes
            == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        )
        assert sorted_tuples(output_df.select("doc_id").collect()) == sorted_tuples(
            [doc_id] for doc_id in expected_ids
        )
    for row in outputs[-1].collect():
        assert (row.text, row.n_chars) == (
            texts[row.doc_id].replace("someone@example.org", "[EMAIL]"),
            len(row.text),
        )
    assert {row.doc_id for row in chunks} == expected_ids and all(
        len(row.ids) == row.length for row in chunks
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, corpus, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), corpus[0]
        ).collect()
        == []
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (
            corpus_pipeline.drop_exact_copies,
            [(1, "other"), (2, "same"), (4, ""), (None, "no id")],
        ),
        (
            corpus_pipeline.drop_near_copies,
            [(1, "other"), (1, "same"), (3, None), (4, ""), (None, "no id")],
        ),
    ],
)
def test_deduplication_keeps_one_row_per_group_regardless_of_ids(
    spark, stage, expected
):
    rows = [
        (1, "same"),
        (1, "same"),
        (1, "other"),
        (2, "same"),
        (2, "same"),
        (3, None),
        (4, ""),
        (None, "no id"),
    ]
    assert (
        sorted_tuples(
            stage(spark, make_documents(spark, rows), "")
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )
