import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chandlery.llm.corpus import read_table
from chandlery.llm.language import fit_language_model, hashed_ngrams, predict_language
from chandlery.llm.queries import document_languages
from tests.llm.support import (
    make_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)


def make_labelled_documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (lang, random_text(rng, 50, alphabet))
        for lang, alphabet in (("aa", "abcde"), ("zz", "vwxyzé"))
        for _ in range(5)
    ]
    return fit_language_model(
        make_labelled_documents(
            spark, [*rows, (None, "qqq"), ("blank", None), ("digits", "123")]
        )
    )


def test_ngram_counts_per_text_match_reference_across_windows():
    texts = ["", "Ab", "abc" * 30_000, "é😀", "ba" * 40_000, "c"]
    bucket_counts = [Counter() for _ in texts]
    for buckets, row_slice, starts in hashed_ngrams(
        pa.array(texts), max_order=3, bits=24
    ):
        for counts, row_buckets in zip(
            bucket_counts[row_slice], np.split(buckets, starts[1:]), strict=True
        ):
            counts.update(row_buckets[row_buckets < 1 << 24].tolist())
    for text, counts in zip(texts, bucket_counts):
        padded = f" {text.lower()} "
        expected = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts.values()) == sorted(expected.values())


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["aa", "zz"]


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    mostly_z = "abc " * 30_000 + "xyz " * 60_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !"),
        (None, "BAD CAB"),
        (4, "é"),
        (4, "é"),
        (5, mostly_z),
    ]
    predictions = predict_language(make_documents(spark, rows), model).collect()
    assert sorted_tuples(row[:2] for row in predictions) == sorted_tuples(
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (None, "aa"),
            (4, "zz"),
            (4, "zz"),
            (5, "zz"),
        ]
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)
    assert predict_language(make_documents(spark, []), model).collect() == []


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_labelled_documents(spark, [("b", "same"), ("a", "same")])
    )
    assert predict_language(make_documents(spark, ["same"]), tied_model).first()[
        1:
    ] == ("a", 0.5)


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(make_labelled_documents(spark, []))
    assert predict_language(make_documents(spark, ["text"]), empty_model).first()[
        1:
    ] == ("und", 0)


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            make_labelled_documents(spark, [(lang, "text") for lang in "abc"]), bits=25
        )
