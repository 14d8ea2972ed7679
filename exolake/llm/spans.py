"""Column expressions for spans: sorted arrays of disjoint, half-open [start, end) intervals.

Pass plain column references to these functions. An expression would be re-evaluated for every
array element.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int>>"


def span(start: Column, end: Column) -> Column:
    """Build a (start, end) span struct."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    """Replace null with an empty span array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping intervals, given their independently sorted starts and ends.

    A gap occurs exactly where the number of intervals ended equals the number started.
    """
    last_index = F.size(starts) - 1
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == last_index) | (end < F.get(starts, i + 1))
    )
    return F.zip_with(merged_starts, merged_ends, span)


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after the spans in [0, `length`). Gaps may be empty."""
    return F.transform(
        F.sequence(F.lit(0), F.size(spans)),
        lambda i: span(
            F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)),
            F.coalesce(F.get(spans, i)["start"], length),
        ),
    )


def filter_outside_spans(elements: Column, spans: Column) -> Column:
    """Return the array elements that are not covered by any span."""
    gaps = complement_spans(spans, F.size(elements))
    return F.flatten(
        F.transform(
            gaps, lambda s: F.slice(elements, s["start"] + 1, s["end"] - s["start"])
        )
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]
