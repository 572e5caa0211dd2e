"""Secret detection using a keyword prefilter, anchored regexes and checksum validation.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is only tried at the start of one of its
keywords, so extra rules add almost no cost for the many texts that contain no secrets.
"""

import base64
import json
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from chandlery.llm.batches import slice_batches
from chandlery.llm.corpus import doc_id, text_or_empty

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Bare hex keys have no keyword, so they are found by mapping every hex digit to "0" and searching for a run of zeros.
HEX_RUN = "0" * 24
_HEX_TO_ZERO_TABLE = bytes.maketrans(b"0123456789abcdef", b"0" * 16)


def has_crc32_suffix(match: re.Match) -> bool:
    """Check whether a token's last six characters are the base-62 CRC-32 of its random part."""
    checksum = sum(
        _BASE62.index(digit) * 62**power
        for power, digit in enumerate(reversed(match["checksum"]))
    )
    return checksum == zlib.crc32(match["random"].encode())


def has_token_header(match: re.Match) -> bool:
    """Check whether a JWT header decodes to JSON containing `alg`."""
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(match["header"] + "=="))
    except (ValueError, RecursionError):
        return False


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Every `pattern` match must start with one of the lowercased `keywords`."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    confirms: Callable[[re.Match], bool] = bool


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule("hex", (HEX_RUN,), r"[0-9a-f]{24,}"),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

# Published token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_(?P<random>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})\b",
        has_crc32_suffix,
    ),
    SecretRule(
        "npm_token",
        ("npm_",),
        r"\bnpm_(?P<random>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})\b",
        has_crc32_suffix,
    ),
    SecretRule(
        "slack_token",
        ("xoxa-", "xoxb-", "xoxp-"),
        r"\bxox[abp]-[0-9]{8,}-[A-Za-z0-9-]{10,}",
    ),
    SecretRule(
        "stripe_key", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"
    ),
    SecretRule(
        "web_token",
        ("eyj",),
        r"(?<![\w-])(?P<header>eyJ[\w-]++)\.[\w-]++\.[\w-]{16,}",
        has_token_header,
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN (?P<label>[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))*+-----END (?P=label)-----",
    ),
    SecretRule("url_password", ("://",), r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


class SecretScanner:
    """Scan text for secrets using the keyword automaton and regexes compiled from a set of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern) for rule in rules]
        self._by_shape = [
            rule_idx for rule_idx, rule in enumerate(rules) if HEX_RUN in rule.keywords
        ]
        self._keywords = ahocorasick.Automaton()
        for keyword in {keyword for rule in rules for keyword in rule.keywords} - {
            HEX_RUN
        }:
            rule_indices = [
                rule_idx
                for rule_idx, rule in enumerate(rules)
                if keyword in rule.keywords
            ]
            self._keywords.add_word(keyword, (len(keyword), rule_indices))
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each secret, sorted by start offset and then by rule order."""
        # Encoding one byte per code point preserves offsets and limits case folding to A-Z.
        ascii_bytes = text.encode("ascii", "replace")
        ascii_text = ascii_bytes.decode()
        last_match_end = [0] * len(self._rules)
        secret_spans = []
        for start, rule_idx in sorted(self._hits(ascii_bytes)):
            if start >= last_match_end[rule_idx] and (
                match := self._patterns[rule_idx].match(ascii_text, start)
            ):
                last_match_end[rule_idx] = match.end()
                if self._rules[rule_idx].confirms(match):
                    secret_spans.append(
                        (self._rules[rule_idx].kind, start, match.end())
                    )
        return secret_spans

    def _hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        if self._keywords:
            for last_pos, (length, rule_indices) in self._keywords.iter(
                ascii_bytes.lower().decode()
            ):
                yield from (
                    (last_pos + 1 - length, rule_idx) for rule_idx in rule_indices
                )
        normalized = ascii_bytes.translate(_HEX_TO_ZERO_TABLE)
        hex_run = HEX_RUN.encode()
        start = normalized.find(hex_run)
        while start >= 0:
            yield from ((start, rule_idx) for rule_idx in self._by_shape)
            start = normalized.find(hex_run, start + len(hex_run))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return `doc_id` and secret `spans` (`kind`, `start`, exclusive `end`, in code points) for each row of `docs`.

    Matches of the same kind are leftmost and non-overlapping. A match that fails its rule's validation is dropped and
    is not rescanned by that rule. Null or empty text has no spans, null ids are preserved, duplicate rows are each
    scanned, other columns are ignored, and empty input gives empty output. Runs in linear time with no shuffle.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        for batch in slice_batches(batches, "text"):
            spans = pa.array(
                [scanner.spans(text) for text in batch["text"].to_pylist()], _SPANS_TYPE
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    schema = "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(scan_batches, schema)
