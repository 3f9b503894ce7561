"""Find, merge and replace text spans within a row using Spark's built-in functions.

Offsets are zero-based code point indices, and ``end`` is exclusive. Spark strings are UTF-8, so seeking to an offset
takes a linear scan. These helpers avoid a scan per span, keeping the cost near-linear for texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

# Number of context characters captured on each side of a match.
_CONTEXT_CHARS = 48


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative numbers with a Hillis-Steele prefix scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start``, ``end``, ``value``, and ``before`` and ``after`` context that stops at adjacent matches.
    Null text has no matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = running(
            transform(matches, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        )

    return coalesce(
        let(regexp_extract_all(text, lit(pattern), 0), build_spans_if_matched), array()
    )


def drop_nested_spans(spans: Column, is_exempt: Callable[[Column], Column]) -> Column:
    """Drop spans contained in an earlier span, unless ``is_exempt`` holds. Spans must be sorted by ``start``."""

    def filter_spans(arr: Column, max_ends: Column) -> Column:
        return F.filter(
            arr,
            lambda span, i: is_exempt(span)
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    return let(
        spans,
        lambda arr: let(
            running(arr["end"], greatest), lambda max_ends: filter_spans(arr, max_ends)
        ),
    )


def replace_spans(
    text: Column, spans: Column, label: Callable[[Column], Column]
) -> Column:
    """Replace each run of overlapping spans with the ``label`` of its first span. Spans must be sorted by ``start``."""

    def rewrite_text(utf32: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder does not strip a leading U+FEFF from the slice.
            with_bom = concat(
                lit(b"\0\0\xfe\xff"), substr(utf32, 4 * start + 1, 4 * (end - start))
            )
            return decode(with_bom, "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(decode_slice(prev_end, span["start"]), label(span)),
            )

        suffix = decode_slice(element_at(max_ends, -1), shiftright(length(utf32), 2))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends = running(spans["end"], greatest)
    replaced = let(
        encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: rewrite_text(utf32, ends)),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
