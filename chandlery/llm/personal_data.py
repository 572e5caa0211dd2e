"""Detect and mask PII in text using native Spark expressions, in a single pass and without a shuffle.

A regular expression finds candidate spans, a validator (Luhn, mod-97, value ranges) checks them, and context words
raise or lower their score. The patterns are possessive and match only from the start of a character run, so they run
in linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.corpus import doc_id, text_or_empty
from chandlery.llm.expressions import let, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.15
# Words suggesting that a nearby number is not a personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "serial",
    "isbn",
    "sku",
    "invoice",
    "order",
    "tracking",
)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_values(digits: Column) -> Column:
    return F.transform(F.split(digits, ""), lambda digit: F.ascii(digit) - ord("0"))


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(
            _digit_values(F.reverse(digits)),
            lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
        )
        return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0

    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters, ignoring spaces, and a valid IBAN checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the value must equal 1 mod 97.
    """

    def passes_mod_97(iban: Column) -> Column:
        rotated = F.concat(F.substring(iban, 5, 30), F.substring(iban, 1, 4))
        values = F.transform(
            F.split(rotated, ""),
            lambda character: F.conv(character, 36, 10).cast("int"),
        )
        return (
            F.aggregate(
                values,
                F.lit(0),
                lambda acc, v: (acc * F.when(v < 10, 10).otherwise(100) + v) % 97,
            )
            == 1
        )

    return let(
        F.replace(match, F.lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban),
    )


def is_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that no digit group is all zeros and that the area number is below 900 and not 666."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII. Texts that do not contain the substring `needs` are skipped."""

    kind: str
    pattern: str
    score: float
    cues: tuple[str, ...]
    needs: str = ""
    confirms: Callable[[Column], Column] = lambda match: F.lit(True)


# These base scores are high enough that negative context cannot push them below `MIN_SCORE`.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "e-mail", "mail", "contact", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host", "client", "server"),
        confirms=is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "visa", "mastercard", "karte", "carte", "tarjeta"),
        confirms=is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        ("phone", "tel", "call", "mobile", "fax", "telefon"),
        needs="+",
        confirms=is_phone_number,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)

# The additional formats without a checksum score below `MIN_SCORE`, so they require a context word nearby.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?![A-Za-z0-9])",
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        confirms=is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        needs="-",
        confirms=is_social_security_number,
    ),
    Recognizer(
        "national_phone",
        r"(?<![0-9+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?!-?[0-9])",
        0.3,
        ("phone", "tel", "call", "mobile", "fax"),
        needs="-",
    ),
)


def pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return the PII spans in a non-null text, grouped by kind and then ordered by start offset.

    Each span has `kind`, `start` and `end` in code points (zero-based, end exclusive), `start_byte` and `end_byte` in
    UTF-8, and `score`. Matches of one kind are leftmost and non-overlapping. A match that fails validation is dropped
    without retrying its substrings. Spans of different kinds may overlap.
    """
    candidates = F.concat(
        *[_find_candidate_spans(text, recognizer) for recognizer in recognizers]
    )
    return F.filter(candidates, lambda span: span["score"] >= min_score)


def find_pii(
    docs_df: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return `doc_id` and the `spans` found by `pii_spans` for every input row, including duplicates.

    Null or empty texts have no spans, null ids are preserved, other columns are ignored, and empty input produces empty
    output. Texts are scanned in full regardless of length, and `min_score` is inclusive.
    """
    return docs_df.select(
        doc_id(), pii_spans(text_or_empty(), min_score, recognizers).alias("spans")
    )


def mask_pii(
    docs_df: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the placeholder of the earliest span, with ties going to the longest. All rows
    (including duplicates) and other columns are preserved. Null texts and texts without PII are unchanged.
    """
    text = F.col("text").cast("string")
    spans = pii_spans(text_or_empty(), min_score, recognizers)
    masked_text = let(
        spans,
        lambda detected: F.when(
            F.size(detected) > 0, _mask_spans(text, detected)
        ).otherwise(text),
    )
    return docs_df.withColumn("text", masked_text)


def _find_candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return all matches with their offsets and scores. Matches that fail validation have a null score."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
                )
            )

        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end["chars"] - F.length(matches[i])).alias("start"),
                end["chars"].alias("end"),
                (end["bytes"] - F.octet_length(matches[i])).alias("start_byte"),
                end["bytes"].alias("end_byte"),
                F.when(
                    recognizer.confirms(matches[i]),
                    _score_match(recognizer, gaps[i], gaps[i + 1]),
                ).alias("score"),
            )

        def pair_offsets(char_offset: Column, byte_offset: Column) -> Column:
            return F.struct(char_offset.alias("chars"), byte_offset.alias("bytes"))

        return F.transform(
            F.zip_with(
                compute_end_offsets(F.length),
                compute_end_offsets(F.octet_length),
                pair_offsets,
            ),
            build_span,
        )

    def to_spans(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(
        F.when(text.contains(recognizer.needs), let(matches, to_spans)), F.array()
    )


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    def adjust_score(context: Column) -> Column:
        def contains_any(words: Sequence[str]) -> Column:
            return context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")

        score = (
            recognizer.score
            + CONTEXT_BONUS * contains_any(recognizer.cues)
            - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
        )
        return F.round(F.least(score, F.lit(1.0)), 2)

    context_chars = F.lit(CONTEXT_CHARS)
    return let(
        F.concat_ws(
            " ",
            F.substr(text_before, -context_chars),
            F.substr(text_after, F.lit(1), context_chars),
        ),
        adjust_score,
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing by byte offset to avoid rescanning the text for every span."""

    def build_masked_text(
        text_bytes: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            prefix = F.substr(
                text_bytes, max_ends[i] + 1, span["start_byte"] - max_ends[i]
            ).cast("string")
            segment = F.concat(prefix, F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start_byte"] >= max_ends[i], segment)

        suffix = F.substr(text_bytes, F.element_at(max_ends, -1) + 1).cast("string")
        return F.concat(F.array_join(F.transform(sorted_spans, mask_span), ""), suffix)

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = F.concat(
            F.array(F.lit(0)), prefix_scan(sorted_spans["end_byte"], F.greatest)
        )
        return let(
            max_ends,
            lambda ends: let(
                text.cast("binary"),
                lambda text_bytes: build_masked_text(text_bytes, sorted_spans, ends),
            ),
        )

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start_byte"].alias("start"),
            (-span["end_byte"]).alias("end"),
            span.alias("span"),
        )

    return let(
        F.sort_array(F.transform(spans, with_sort_key))["span"], mask_sorted_spans
    )
