"""Row-level column expressions that find, list and mask spans of a text.

Positions are zero-based code point offsets, and a span's end is exclusive. The cost grows with the
sum of the text length and the number of matches, not with their product.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise re-evaluate it for every element that a lambda is applied to.
    """
    return F.transform(F.array(value), func)[0]


def matches(
    text: Column, pattern: str, prefilter_chars: str = "", context: int = 0
) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex, or an empty array for null text.

    Each match has ``start``, ``end``, ``value`` and a ``context`` field holding up to ``context``
    characters from either side, including other matches. If ``prefilter_chars`` is given, texts
    that contain none of those characters are skipped.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(ends: Column, value: Column, index: Column) -> Column:
            context_parts = [
                _match_context(values, gaps, index, context, side)
                for side in (-1, 1)
                if context
            ]
            return F.struct(
                (ends[index] - F.length(value)).alias("start"),
                ends[index].alias("end"),
                value.alias("value"),
                F.concat_ws(" ", *context_parts).alias("context"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return evaluate_once(
            _prefix_scan(
                segment_lengths, lambda acc, prev: acc + F.coalesce(prev, F.lit(0))
            ),
            lambda ends: F.transform(
                values, lambda value, index: build_match(ends, value, index)
            ),
        )

    all_matches = evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            evaluate_once(
                F.split(text, pattern), lambda gaps: locate_matches(values, gaps)
            ),
        ),
    )
    may_match = F.lit(not prefilter_chars)
    for character in prefilter_chars:
        may_match |= text.contains(character)
    return F.coalesce(F.when(may_match, all_matches), F.array())


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a label for its kind, such as ``[EMAIL]``.

    Spans must be sorted by start. Overlapping spans are merged and take the kind of the first.
    """

    def apply_masks(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def mask_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            label = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), label),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

    masked_text = evaluate_once(
        _prefix_scan(spans["end"], F.greatest),
        lambda max_ends: evaluate_once(
            F.split(text, ""), lambda characters: apply_masks(characters, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)


def summarise_spans(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return counts per base kind, a digest of base spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column) -> Column:
        items = F.transform(
            selected, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _match_context(
    values: Column, gaps: Column, index: Column, width: int, side: int
) -> Column:
    """Return up to ``width`` characters before (``side`` -1) or after (``side`` 1) a match.

    The context is assembled from neighbouring matches and gaps, because a substring would rescan
    the text from the start for every match. Matches are non-empty, so ``width`` neighbours suffice.
    """

    def truncate(text: Column) -> Column:
        return (F.left if side > 0 else F.right)(text, F.lit(width))

    def get_adjacent_gap(i: Column) -> Column:
        return gaps[i + 1 if side > 0 else i]

    def extend_context(acc: Column, i: Column) -> Column:
        extended = F.concat(*[acc, values[i], get_adjacent_gap(i)][::side])
        return F.when(
            (i != index) & (F.length(acc) < width), truncate(extended)
        ).otherwise(acc)

    stop_index = F.greatest(F.least(index + side * width, F.size(values) - 1), F.lit(0))
    return evaluate_once(
        truncate(get_adjacent_gap(index)),
        lambda gap: F.when(F.length(gap) == width, gap).otherwise(
            F.aggregate(F.sequence(index, stop_index), gap, extend_context)
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a non-empty array by stride doubling (Hillis-Steele)."""

    def scan_step(totals: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            totals, lambda total, i: combine(total, F.get(totals, i - stride))
        )

    return evaluate_once(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr)).cast("int")), arr, scan_step
        ),
    )
