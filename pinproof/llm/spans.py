"""Column expressions that find, merge and replace text spans.

A span is a struct with zero-based ``start`` (inclusive) and ``end`` (exclusive) code point offsets.
All expressions use built-in Spark functions and run in near-linear time in the length of the text,
regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda total, i: F.when(i < stride, total).otherwise(
                combine(acc[i - stride], total)
            ),
        )

    def scan(bound_values: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(bound_values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), bound_values, scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match empty text.

    Each match is a span with its ``value`` and the context ``before`` and ``after`` it, truncated
    at the neighbouring match. Null text has no matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def search(full_text: Column) -> Column:
        def locate_matches(matches: Column) -> Column:
            gaps = F.when(F.size(matches) > 0, F.split(full_text, pattern))
            return let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

        return let(F.regexp_extract_all(full_text, F.lit(pattern), 0), locate_matches)

    return let(F.coalesce(text, F.lit("")), search)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping ones, keeping the first span's other fields.

    ``start`` must be the first field of the struct.
    """

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == 0) | (span.start >= F.get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(F.get(sorted_spans, i + 1).start, end) >= end,
        )
        return F.zip_with(
            first_spans, ends, lambda span, end: span.withField("end", end)
        )

    return let(
        F.sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans.end, F.greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Merge overlapping spans, then replace each one in the text with ``replacement_fn(span)``."""

    # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start.
    def slice_text(encoded: Column, start: Column, end: Column) -> Column:
        byte_slice = F.substring(encoded, start * 4 + 1, (end - start) * 4)
        return F.decode(F.concat(F.lit(_UTF32_BOM), byte_slice), "UTF-32")

    def rebuild_text(encoded: Column, merged: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            next_start = F.coalesce(
                F.get(merged, i + 1).start, F.shiftright(F.length(encoded), 2)
            )
            return F.concat(
                replacement_fn(span), slice_text(encoded, span.end, next_start)
            )

        prefix = slice_text(encoded, F.lit(0), merged[0].start)
        return F.concat(prefix, F.array_join(F.transform(merged, build_segment), ""))

    replaced_text = let(
        F.encode(text, "UTF-32"),
        lambda encoded: let(
            merge_spans(spans), lambda merged: rebuild_text(encoded, merged)
        ),
    )
    return F.when(F.size(spans) > 0, replaced_text).otherwise(text)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its ``kind``, such as ``[EMAIL]``."""
    return replace_spans(
        text, spans, lambda span: F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
    )
