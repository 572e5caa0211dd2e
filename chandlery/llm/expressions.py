"""Column expressions for arrays, including the span arrays returned by the scanners."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element re-evaluation inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Return the inclusive prefix scan of an array under an associative `combine` (cumulative sum by default).

    Uses log n passes, doubling the stride each time. Appending to an accumulator would copy n^2 / 2 elements.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(F.lit(2), step).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return `n_<kind>` counts and a `base_sha256` digest for base-kind spans, plus all `spans` as `kind:start:end`."""

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return [
        *[
            F.size(filter_spans_by_kind(spans, [kind]))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans_by_kind(spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    ]
