"""Column expressions for spans and sliding windows within a single text.

A span is a struct with a zero-based ``start`` and an exclusive ``end``. Every expression here runs in
near-linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.arrays import array_sum, bind_once

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def map_sliding_windows(
    values: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func(*window)`` to every window of ``width`` consecutive array elements."""

    def map_windows(items: Column) -> Column:
        first_items = F.slice(items, 1, F.greatest(F.size(items) - width + 1, F.lit(0)))
        return F.transform(
            first_items,
            lambda first, i: func(
                first, *(items[i + step] for step in range(1, width))
            ),
        )

    return bind_once(values, map_windows)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima by recursive doubling. Appending to an accumulator would be quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def build_strides(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1)))
        return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))

    return bind_once(
        values, lambda items: F.aggregate(build_strides(items), items, scan_step)
    )


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with a ``value`` field. Offsets are in code points."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            values,
            prefix_scan(strides, lambda acc, stride: acc + stride),
            lambda value, end: span(end - F.length(value), end).withField(
                "value", value
            ),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(F.size(values) > 0, to_spans(values)).otherwise(
            F.array()
        ),
    )


def _with_running_max_end(
    spans: Column, func: Callable[[Column, Callable[[Column], Column]], Column]
) -> Column:
    """Call ``func(spans, max_end)``, where ``max_end(n)`` is the maximum end of the first n spans, or -1 if n is 0."""

    def apply(items: Column) -> Column:
        running_max = prefix_scan(items["end"], F.greatest)
        return bind_once(
            running_max,
            lambda ends: func(
                items, lambda n: F.coalesce(F.get(ends, n - 1), F.lit(-1))
            ),
        )

    return bind_once(spans, apply)


def sort_spans(spans: Column) -> Column:
    """Sort spans by start, then by descending length. The sort is stable."""

    def compare(left: Column, right: Column) -> Column:
        start_diff = left["start"] - right["start"]
        return F.when(start_diff != 0, start_diff).otherwise(right["end"] - left["end"])

    return F.array_sort(spans, compare)


def drop_contained_spans(
    sorted_spans: Column, can_drop: Callable[[Column], Column]
) -> Column:
    """Drop spans that satisfy ``can_drop`` and are contained in an earlier span."""
    return _with_running_max_end(
        sorted_spans,
        lambda items, max_end: F.filter(
            items, lambda item, i: ~can_drop(item) | (item["end"] > max_end(i))
        ),
    )


def merged(sorted_spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Each merged span takes its other fields from the first span in its run."""

    def merge_runs(items: Column, max_end: Callable[[Column], Column]) -> Column:
        def build_runs(run_starts: Column) -> Column:
            def extend_span(start_idx: Column, run_idx: Column) -> Column:
                return items[start_idx].withField(
                    "end",
                    max_end(F.coalesce(F.get(run_starts, run_idx + 1), F.size(items))),
                )

            return F.transform(run_starts, extend_span)

        return bind_once(
            F.filter(
                F.transform(items, lambda _, i: i),
                lambda i: items[i]["start"] > max_end(i),
            ),
            build_runs,
        )

    return _with_running_max_end(sorted_spans, merge_runs)


def total_length(disjoint_spans: Column) -> Column:
    return array_sum(
        F.transform(disjoint_spans, lambda item: item["end"] - item["start"])
    )


def gaps(disjoint_spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted spans, including empty gaps."""
    starts = F.array_prepend(disjoint_spans["end"], F.lit(0))
    return F.zip_with(
        starts,
        F.array_append(disjoint_spans["start"], length),
        lambda start, end: span(start, end),
    )


def with_text_slicer(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``func(slice_text)``, where ``slice_text(start, end)`` extracts a substring in O(end - start) time.

    ``substring`` scans UTF-8 from the beginning, so the text is first encoded as fixed-width UTF-32.
    """

    def apply(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        return func(slice_text)

    return bind_once(F.encode(text, "UTF-32"), apply)


def redact_spans(text: Column, sorted_spans: Column) -> Column:
    """Replace each merged run of spans with a placeholder for its first span's ``kind``, such as ``<EMAIL>``."""

    def redact(runs: Column, slice_text: Callable[[Column, Column], Column]) -> Column:
        def render_part(gap: Column, run: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(run["kind"]), F.lit(">"))
            return F.concat_ws("", slice_text(gap["start"], gap["end"]), placeholder)

        return F.array_join(
            F.zip_with(gaps(runs, F.length(text)), runs, render_part), ""
        )

    redacted = bind_once(
        merged(sorted_spans),
        lambda runs: with_text_slicer(
            text, lambda slice_text: redact(runs, slice_text)
        ),
    )
    return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)
