"""Detect secrets and multi-part credentials.

Strong patterns are specific enough to report on their own. Weak patterns are not: a username, host
or random-looking string is harmless by itself. A weak part is reported only if a complementary part
is nearby in the same scope: a secret next to an identifier or endpoint, or vice versa. A scope ends
at a blank line or before a ``[section]`` heading.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.llm.corpus import select_texts_with_id
from tastemesh.llm.text_spans import evaluate_once, matches
from tastemesh.sources.scratch import materialize

MAX_LINK_DISTANCE = 300

_SCOPE_BREAK_PATTERN = r"\n(?=[ \t\r]*+(?:\n|\[[\w .-]++\][ \t\r]*+\n))"
_ASSIGNMENT_OPERATOR_PATTERN = r"""["']? *+[:=] *+["']?"""
_ASSIGNMENT_PATTERN = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"


@dataclass(frozen=True)
class Detector:
    """Rule for one kind of credential part.

    If ``needs`` is set, only texts containing one of its characters are searched.
    """

    kind: str
    is_secret: bool
    pattern: str
    needs: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull


def _has_min_secret_length(value: Column) -> Column:
    return F.length(F.regexp_extract(value, _ASSIGNMENT_PATTERN, 1)) >= 6


def _looks_random(value: Column) -> Column:
    has_mixed_chars = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    return has_mixed_chars & (F.size(F.array_distinct(F.split(value, ""))) >= 14)


STRONG_DETECTORS = (
    Detector("assign", True, _ASSIGNMENT_PATTERN, ":=", _has_min_secret_length),
    Detector("access", False, "AKIA[A-Z0-9]{16,}+", "K"),
    Detector("hex", True, "[0-9a-f]{24,}+"),
)
WEAK_DETECTORS = (
    Detector(
        "identifier",
        False,
        r"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:account|app|client|key|user)[_-]?s?id)"
        rf"{_ASSIGNMENT_OPERATOR_PATTERN}[\w.@-]{{3,}}+",
        ":=",
    ),
    Detector(
        "endpoint",
        False,
        r"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]*[\w/]"""
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}\w[\w.-]++(?!://)(?::[0-9]++)?)",
        ":=",
    ),
    Detector(
        "passphrase",
        True,
        rf"(?i)(?<![a-z])(?!passw(?:or)?d{_ASSIGNMENT_OPERATOR_PATTERN}[A-Za-z0-9+/_.=-]{{6,}}+(?![^\s\"',;]))"
        r"(?:pass(?:word|wd|phrase)?|pwd?|pin|(?<!api_)key|auth)"
        rf"""{_ASSIGNMENT_OPERATOR_PATTERN}[^\s"',;]{{3,}}+""",
        ":=",
    ),
    Detector("url_login", True, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", "@"),
    Detector(
        "random",
        True,
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
        is_valid=_looks_random,
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS
BASE_KINDS = tuple(detector.kind for detector in STRONG_DETECTORS)


def find_credentials(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each ``doc_id`` with its ``spans`` (``start``, ``end``, ``kind``, ``linked``).

    A span is linked if it is within ``reach`` characters of a complementary part. Spans are sorted
    by start, then by kind in ``DETECTORS`` order. Null or empty text has no spans. Rows with a null
    id are dropped, rows with a duplicate id each get the distinct spans for that id, and other
    columns are ignored. Empty input gives empty output. Only spans are shuffled, never text.
    """
    texts_df = select_texts_with_id(docs)
    parts_df = link_parts(materialize(find_credential_parts(texts_df)), reach)
    reported_df = parts_df.where(F.col("linked") | F.col("kind").isin(*BASE_KINDS))
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", "place", "end", "kind", "linked"))
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("place"))
    return (
        texts_df.select("doc_id")
        .join(reported_df.groupBy("doc_id").agg(spans.alias("spans")), "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )


def find_credential_parts(texts_df: DataFrame) -> DataFrame:
    """Return every candidate credential part with the start offset of its ``scope``."""
    text = F.col("text")
    candidates = F.concat(
        *(_parts(text, i, detector) for i, detector in enumerate(DETECTORS))
    )
    breaks = _parts(text, -1, Detector("break", False, _SCOPE_BREAK_PATTERN))
    spans = evaluate_once(
        candidates, lambda parts: F.when(F.size(parts) > 0, F.concat(parts, breaks))
    )
    is_break = F.col("place") < 0
    window = Window.partitionBy("doc_id").orderBy("start")
    return (
        texts_df.select("doc_id", F.inline(spans))
        .distinct()
        .withColumn(
            "scope", F.max(F.when(is_break, F.col("start")).otherwise(-1)).over(window)
        )
        .where(~is_break)
    )


def link_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Flag parts within ``reach`` characters of a complementary part, using a binned range join.

    Scopes are split into bins of width ``reach``, and each part is assigned to every bin it
    overlaps. Any match must be in the same or an adjacent bin, and if a bin contains a match, its
    earliest-starting or latest-ending part also matches. Each part is therefore compared with at
    most three intervals per bin, however dense the parts are.
    """
    start, end = F.col("start"), F.col("end")
    bins = F.sequence(F.floor(start / reach), F.floor(end / reach))
    binned_df = parts_df.withColumn("cell", F.explode(bins))
    join_keys = ["doc_id", "scope", "is_secret", "cell"]
    extents_df = (
        binned_df.groupBy(*join_keys)
        .agg(
            F.struct(F.min(start).alias("start"), F.max(end).alias("end")).alias(
                "extent"
            )
        )
        .withColumn("is_secret", ~F.col("is_secret"))
        .withColumn("cell", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)))
        .groupBy(*join_keys)
        .agg(F.collect_list("extent").alias("partners"))
    )
    is_near = F.exists(
        "partners",
        lambda other: F.greatest(other["start"] - end, start - other["end"]) <= reach,
    )
    joined_df = binned_df.join(extents_df, join_keys, "left").withColumn(
        "near", F.coalesce(is_near, F.lit(False))
    )
    return joined_df.groupBy(*parts_df.columns).agg(F.max("near").alias("linked"))


def _parts(text: Column, detector_index: int, detector: Detector) -> Column:
    def build_part(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(detector_index).alias("place"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.is_secret).alias("is_secret"),
        )

    candidates = matches(text, detector.pattern, detector.needs)
    return F.transform(
        F.filter(candidates, lambda match: detector.is_valid(match["value"])),
        build_part,
    )
