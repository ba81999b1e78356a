"""Find, merge and remove text spans using only built-in Spark functions.

A span is a struct with a zero-based ``start`` and an exclusive ``end``. A text's spans stay in its row, and
processing time is nearly linear in the number of spans.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodeworks.llm.columns import let

SPANS_SCHEMA = "array<struct<start:int,end:int>>"
KIND_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


class Detector(NamedTuple):
    """A detector for one kind of span, defined by a Java regex and a predicate that validates each match.

    Texts that do not contain the literal ``marker`` are skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)
    marker: str = ""

    def find(self, text: Column) -> Column:
        """Return the leftmost non-overlapping matches, filtered by ``accepts``. Null text has no matches.

        Each match has ``kind, start, end`` with offsets in code points, its ``value``, and the text ``before``
        and ``after`` it up to the adjacent matches.
        """
        values = F.when(
            text.contains(self.marker),
            F.regexp_extract_all(text, F.lit(self.pattern), 0),
        )
        candidates = let(
            values,
            lambda matches: F.when(
                F.exists(matches, self.accepts), self._locate(text, matches)
            ),
        )
        return F.coalesce(
            F.filter(candidates, lambda span: self.accepts(span["value"])), F.array()
        )

    def _locate(self, text: Column, values: Column) -> Column:
        """Compute match offsets from cumulative match and gap lengths, since Spark does not return them."""

        def build_spans(gaps: Column, ends: Column) -> Column:
            return F.transform(
                values,
                lambda value, i: F.struct(
                    F.lit(self.kind).alias("kind"),
                    (ends[i] - F.length(value)).alias("start"),
                    ends[i].alias("end"),
                    value.alias("value"),
                    gaps[i].alias("before"),
                    gaps[i + 1].alias("after"),
                ),
            )

        def spans_from_gaps(gaps: Column) -> Column:
            lengths = F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return let(
                prefix_scan(lengths, operator.add), lambda ends: build_spans(gaps, ends)
            )

        return let(F.split(text, self.pattern), spans_from_gaps)


def find_all(text: Column, detectors: Sequence[Detector]) -> Column:
    """Concatenate the spans from all detectors, in detector order."""
    return F.concat(*[detector.find(text) for detector in detectors])


def drop_extra_fields(spans: Column) -> Column:
    """Keep only the ``kind, start, end`` fields of each span."""
    return F.transform(
        spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the order of ``kinds``, with unlisted kinds last."""
    reversed_kinds = F.array(*map(F.lit, reversed(kinds)))
    keyed = F.transform(
        spans,
        lambda span: F.struct(
            span["start"],
            -F.array_position(reversed_kinds, span["kind"]),
            span.alias("span"),
        ),
    )
    return F.sort_array(keyed)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an int array under an associative function, in log2(n) doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda total, i: F.when(
                i >= stride, combine(acc[i - stride], total)
            ).otherwise(total),
        )

    def scan(initial: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return let(values.cast("array<int>"), scan)


def merge(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint ``start, end`` intervals."""

    def build_intervals(starts: Column, ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def sort_and_merge(span_array: Column) -> Column:
        endpoints = F.array(
            F.sort_array(span_array["start"]), F.sort_array(span_array["end"])
        )
        return let(endpoints, lambda pair: build_intervals(pair[0], pair[1]))

    return let(spans, sort_and_merge)


def filter_uncovered(spans: Column, covering_spans: Column) -> Column:
    """Keep the spans not fully covered by ``covering_spans``, using a binary search for each."""

    def is_uncovered(span: Column, merged: Column) -> Column:
        def search_step(low: Column, step: Column) -> Column:
            return F.when(
                F.get(merged, low + step)["start"] <= span["start"], low + step
            ).otherwise(low)

        preceding_idx = F.aggregate(
            F.lit([1 << bit for bit in reversed(range(30))]), F.lit(-1), search_step
        )
        return F.coalesce(
            F.get(merged, preceding_idx)["end"] < span["end"], F.lit(True)
        )

    return let(
        merge(covering_spans),
        lambda merged: F.filter(spans, lambda span: is_uncovered(span, merged)),
    )


def total_length(merged_spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        merged_spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def uncovered_segments(data: Column, merged_spans: Column, unit: int = 1) -> Column:
    """Return the binary segments before, between and after merged spans, with ``unit`` bytes per span position."""

    def extract_segments(binary: Column) -> Column:
        starts = F.array_prepend(merged_spans["end"], 0)
        ends = F.array_append(
            merged_spans["start"], (F.length(binary) / unit).cast("int")
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(binary, start * unit + 1, (end - start) * unit),
        )

    return let(data, extract_segments)


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each contiguous range of code points covered by the spans with a placeholder.

    The text is sliced as fixed-width UTF-32, so an offset can be located without scanning earlier characters. Each
    segment is prefixed with a byte order mark so that decoding does not strip one that belongs to the text.
    """
    bom = F.lit("\N{BYTE ORDER MARK}".encode("utf-32-be"))
    segments = let(
        merge(spans),
        lambda merged: uncovered_segments(F.encode(text, "UTF-32"), merged, unit=4),
    )
    decoded = F.transform(
        segments, lambda segment: F.decode(F.concat(bom, segment), "UTF-32")
    )
    return F.when(F.size(spans) > 0, F.array_join(decoded, placeholder)).otherwise(text)
