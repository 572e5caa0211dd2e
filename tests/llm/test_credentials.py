"""Tests for secret detection. All passwords, keys and tokens are fake."""

import base64
import hashlib
import random
import re
import string
import zlib

import pytest

from chandlery.llm.corpus import read_table
from chandlery.llm.credentials import BASE_KINDS, RULES, SecretScanner, find_secrets
from chandlery.llm.queries import secrets_report
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, sorted_tuples

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
SCANNER = SecretScanner(RULES)


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def with_checksum(random_part: str) -> str:
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    checksum = zlib.crc32(random_part.encode())
    return random_part + "".join(
        alphabet[checksum // 62**place % 62] for place in reversed(range(6))
    )


def web_token(header: bytes) -> str:
    return base64.urlsafe_b64encode(header).decode().rstrip("=") + ".e30." + "x" * 20


def test_prefilter_preserves_all_reference_regex_matches():
    rng = random.Random(2)
    parts = [
        *"=: \"'\né😀K",
        "Token",
        "secre",
        "secret",
        "PASSWD",
        "api_key",
        "apikey",
        "toKen",
    ]
    parts += ["AKIA", "akia", "XYZ9" * 2, "abcdef012345", "0", "ab", "g"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert [
            span for span in SCANNER.spans(text) if span[0] in BASE_KINDS
        ] == reference_spans(text), text


@pytest.mark.parametrize(
    ("secret", "kind"),
    [
        ("ghp_" + with_checksum("MadeUp" * 5), "github_token"),
        ("ghp_" + "MadeUp" * 6, None),
        ("npm_" + with_checksum("MadeUp" * 5), "npm_token"),
        (web_token(b'{"alg":"none"}'), "web_token"),
        (web_token(b'{"alg":'), None),
        ("xoxb-00000000-made-up-value", "slack_token"),
        ("sk_live_" + "MadeUp" * 4, "stripe_key"),
        (
            "-----BEGIN EC PRIVATE KEY-----\nmade-up\n-----END EC PRIVATE KEY-----",
            "private_key",
        ),
        ("://someone:made-up@", "url_password"),
    ],
)
def test_detects_only_secrets_that_pass_validation(secret, kind):
    assert SCANNER.spans(f"😀 {secret} é") == (
        [(kind, 2, 2 + len(secret))] if kind else []
    )


def test_scans_keyword_heavy_texts_in_linear_time():
    texts = [
        "token" * 100_000,
        "eyJ" * 200_000,
        "AKIA" * 100_000,
        "f" * 500_000,
        "-----BEGIN PRIVATE KEY-----" * 20_000,
    ]
    assert [len(SCANNER.spans(text)) for text in texts] == [0, 0, 1, 1, 0]


def test_returns_spans_for_every_edge_case_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "token=made-up"),
        (50, "token=made-up"),
        (50, "token=made-up"),
    ]
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in find_secrets(make_documents(spark, rows)).collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, reference_spans(text or "")) for doc_id, text in rows
    )
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_report_has_span_counts_and_digest_for_every_document(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    report = secrets_report(spark, data_dir).collect()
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
