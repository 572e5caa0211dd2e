"""Tests for PII detection and masking. All addresses and card, phone and account numbers are synthetic."""

import hashlib
import random
import re

import pytest

from chandlery.llm.corpus import read_table
from chandlery.llm.personal_data import BASE_KINDS, find_pii, mask_pii
from chandlery.llm.queries import pii_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    sorted_tuples,
)


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character in "0123456789"]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts) -> list[list]:
    return [
        row.spans for row in sorted(find_pii(make_documents(spark, texts)).collect())
    ]


def make_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(1)
    fragments = [*"@.. --+()_é😀\n", "a", "b.c", "@x.org", "1", "25", "256", "007"]
    fragments += ["1.2.3.4", "4111111111111111", "+49 30 12"]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def test_base_spans_match_reference_patterns(spark):
    texts = [
        *make_fuzz_texts(3_000),
        *EDGE_CASE_TEXTS[:-1],
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".1.1.1",
        "a@b.c_d@e.f",
    ]
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in BASE_KINDS
        ] == reference_spans(text), text


def test_report_contains_span_counts_and_hash_per_document(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    report = pii_report(spark, data_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]


def test_extended_kinds_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay to DE89 3704 0044 0532 0130 00 now": ["iban"],
        "pay to GB82WEST12345698765432.": ["iban"],
        "pay to GB83WEST12345698765432.": [],
        "my SSN is 078-05-1120": ["ssn"],
        "my SSN is 000-05-1120": [],
        "part 078-05-1120": [],
        "call (202) 555-0143": ["national_phone"],
        "202-555-0143 is my phone": ["national_phone"],
        "call about order 202-555-0143": [],
        "phone " + "x" * 60 + " 202-555-0143": [],
    }
    assert [
        [span.kind for span in spans] for spans in collect_spans(spark, cases)
    ] == list(cases.values())


def test_context_adjusts_score_without_dropping_base_spans(spark):
    spans_per_text = collect_spans(
        spark, ["at 10.0.0.1", "host 10.0.0.1", "version 10.0.0.1"]
    )
    assert [spans[0].score for spans in spans_per_text] == pytest.approx(
        [0.7, 1.0, 0.55]
    )


def test_masking_replaces_only_detected_spans(spark):
    texts = [*make_fuzz_texts(500), *EDGE_CASE_TEXTS]
    docs_df = make_documents(spark, texts)
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    for text, spans, row in zip(
        texts, collect_spans(spark, texts), sorted(masked_df.collect()), strict=True
    ):
        expected, cursor = "", 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
            expected += (
                f"{text[cursor : span.start]}[{span.kind.upper()}]"
                if span.start >= cursor
                else ""
            )
            cursor = max(cursor, span.end)
        assert row.text == (expected + text[cursor:] if spans else text)


def test_pathological_inputs_run_in_linear_time_without_stack_overflow(spark):
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "1 " * 250_000,
        "a@b" + ".c" * 200_000,
        "é 1.2.3.4 " * 30_000,
    ]
    assert [len(spans) for spans in collect_spans(spark, texts)] == [0, 0, 0, 1, 30_000]
    assert (
        mask_pii(make_documents(spark, texts[-1:])).first().text == "é [IP] " * 30_000
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = make_documents(spark, [(None, "a@b.c"), (1, None), (1, None)])
    masked_df = mask_pii(docs_df).select("doc_id", "text")
    assert sorted_tuples(masked_df.collect()) == [
        (1, None),
        (1, None),
        (None, "[EMAIL]"),
    ]
    assert find_pii(make_documents(spark, [])).collect() == []


def test_physical_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    for df in (
        pii_report(spark, data_dir),
        mask_pii(read_table(spark, data_dir, "documents")),
    ):
        assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(df))
