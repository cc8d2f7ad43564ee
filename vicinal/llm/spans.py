"""Column expressions on spans: structs whose ``start`` and exclusive ``end`` count code points."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vicinal.llm.expressions import let, prefix_scan


def match_end_offsets(text: Column, regex: str) -> Column:
    """Where each of the leftmost matches ends.

    Regular expressions report no positions, so the lengths of matches and gaps are added up.
    """

    def ends(matches: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return prefix_scan(strides, lambda a, b: a + b)

    return let(F.regexp_extract_all(text, F.lit(regex), 0), ends)


def drop_covered_spans(spans: Column, kind: str) -> Column:
    """Spans in order of their starts, less those of one ``kind`` that lie within an earlier one."""

    def uncovered(spans: Column, reach: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != kind)
            | (span["end"] > _max_end_before(reach, i)),
        )

    return _with_running_max_end(spans, uncovered)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with its spans, in order of their starts, replaced; null if there are none.

    Spans that overlap share the replacement of the first.
    """

    def rewrite(spans: Column, reach: Column) -> Column:
        # Slicing an array is direct, whereas every substring would count from the text's start.
        def around_spans(characters: Column) -> Column:
            def lead_up(span: Column, i: Column) -> Column:
                done = _max_end_before(reach, i)
                gap = F.slice(characters, done + 1, span["start"] - done)
                return F.when(
                    span["start"] >= done, F.concat_ws("", gap, replacement(span))
                )

            tail = F.substr(text, F.array_max(reach) + 1)
            return F.concat_ws("", F.transform(spans, lead_up), tail)

        return F.when(F.size(spans) > 0, let(F.split(text, ""), around_spans))

    return _with_running_max_end(spans, rewrite)


def filter_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    each = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(each, ",")


def _with_running_max_end(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Call ``body`` with sorted spans and, for each, the furthest end up to and including it."""
    return let(
        spans,
        lambda s: let(prefix_scan(s["end"], F.greatest), lambda reach: body(s, reach)),
    )


def _max_end_before(reach: Column, i: Column) -> Column:
    return F.coalesce(F.get(reach, i - 1), F.lit(0))
