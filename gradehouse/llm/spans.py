"""Column expressions for text spans, using only built-in Spark functions.

A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``learned`` flag
that is true if it was detected by a model rather than a regex. Span arrays are sorted by start.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, learned: boolean>>"

# The UTF-32 BOM. Decoding strips one leading BOM, so prepend one to preserve any in the text.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_pattern_spans(
    text: Column,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column] = lambda match: F.lit(True),
    learned: bool = False,
) -> Column:
    """Return spans for the leftmost non-overlapping matches whose text satisfies ``predicate``."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches, _prefix_scan(lengths, lambda a, b: a + b), build_span
        )
        return F.when(F.exists(matches, predicate), F.array_compact(spans)).otherwise(
            F.array()
        )

    def build_span(match: Column, end: Column) -> Column:
        span = F.struct(F.lit(kind), end - F.length(match), end, F.lit(learned))
        return F.when(predicate(match), span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches).cast(
        SPANS_SCHEMA
    )


def concat_sorted_spans(*spans: Column) -> Column:
    """Concatenate span arrays and sort by start, preserving argument order for ties."""
    return F.array_sort(
        F.concat(*spans), lambda left, right: left["start"] - right["start"]
    )


def describe(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def redact(text: Column, spans: Column, mask: str) -> Column:
    """Replace each run of overlapping or adjacent spans with a single ``mask``."""

    # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
    def apply_mask(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def extract_gap(prev_end: Column, next_start: Column) -> Column:
            gap = F.when(next_start > prev_end, slice_text(prev_end, next_start))
            return F.when(
                next_start.isNull(), slice_text(prev_end, F.length(text))
            ).otherwise(gap)

        running_max_ends = _prefix_scan(spans["end"], F.greatest)
        gaps = F.zip_with(
            running_max_ends, F.slice(spans["start"], 2, F.size(spans)), extract_gap
        )
        return F.concat_ws(mask, slice_text(F.lit(0), spans[0]["start"]), gaps)

    return F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), apply_mask)
    ).otherwise(text)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, scan_step
        )

    return let(numbers, scan)
