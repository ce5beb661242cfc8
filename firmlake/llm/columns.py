"""Column expressions for text and text spans. All run in near-linear time in the text length.

A span has a ``start`` (inclusive) and an ``end`` (exclusive), both zero-based code point offsets.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_UTF32_MARK = b"\x00\x00\xfe\xff"


def normalise_text(text: Column | str) -> Column:
    """Convert null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD))).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix scan in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def match_spans(text: Column, pattern: str) -> Column:
    """Return the span and ``value`` of each leftmost, non-overlapping match.

    The pattern must not match the empty string.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]
        end_offsets = prefix_scan(
            F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.zip_with(
            matches,
            end_offsets,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern)
    return let(F.struct(matches.alias("matches"), gaps.alias("gaps")), build_spans)


def cumulative_max_ends(spans: Column) -> Column:
    """Return the maximum ``end`` before each span, followed by the overall maximum. Spans must be sorted by start."""
    return prefix_scan(
        F.array_prepend(F.transform(spans, lambda span: span["end"]), 0), F.greatest
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``. Spans fully covered by earlier ones are skipped."""

    def apply_replacements(inputs: Column) -> Column:
        utf32 = inputs["wide"]
        max_ends = inputs["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_MARK),
                    F.substr(utf32, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def replace_span(span: Column, i: Column) -> Column:
            return F.when(
                span["end"] > max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), span["replacement"]),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, replace_span), ""), suffix)

    # UTF-32 is fixed-width, so a substring can be sliced without scanning the characters before it.
    return let(
        F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            cumulative_max_ends(spans).alias("covered"),
        ),
        apply_replacements,
    )
