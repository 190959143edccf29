"""Finding and masking personal data, with built-in functions only and no shuffle.

A pattern proposes spans, a checksum or range test confirms them, and words close by move their
score. The patterns are possessive and anchored at the start of a run, so that long runs of digits
or letters cost neither backtracking nor stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.text_spans import evaluate_once, mask_spans, matches

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40

_CUE_BONUS = 0.3
_NEGATIVE_CUE_PENALTY = 0.2

# Words that announce numbers of things rather than of people.
_NEGATIVE_CUES = (
    "version|release|build|order|invoice|serial|tracking|isbn|sku|sample|dummy"
)


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data. A text is searched only if it has a character of ``needs``."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    cues: str
    needs: str = ""


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def weighted(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return _array_sum(F.transform(F.split(F.reverse(digits), ""), weighted)) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an IBAN without blanks has the right check digits (ISO 7064)."""

    def append(remainder: Column, character: Column) -> Column:
        return F.concat(remainder, F.conv(character, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), append) == 1


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, number: total + number)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return F.when(
        F.length(_extract_digits(value)).between(12, 19),
        passes_luhn(_extract_digits(value)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    account = F.replace(value, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod97(account)


def _is_routing_number(value: Column) -> Column:
    weights = F.array(*map(F.lit, (3, 7, 1)))
    products = F.transform(
        F.split(value, ""), lambda d, at: d.cast("int") * weights[at % 3]
    )
    return _array_sum(products) % 10 == 0


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


_PHONE_CUES = "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"

# The first four kinds score so high that no doubt takes them below MIN_SCORE. The last three
# reach it only beside one of their cue words.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.85,
        "e-?mail|contact|write|courriel|correo",
        needs="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.7,
        "ip|address|host|client",
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    Recogniser(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.75, _PHONE_CUES, needs="+"
    ),
    Recogniser(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.65,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recogniser(
        "routing",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        _is_routing_number,
        0.3,
        "routing|aba|transit",
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_ssn,
        0.35,
        "ssn|security",
    ),
    Recogniser(
        "local_phone",
        r"[(0-9](?<![0-9A-Za-z+(.-].)(?<![0-9)] .)[0-9]{1,4}\)?[ .-][0-9][ .0-9-]{4,13}[0-9]\b",
        _is_phone,
        0.25,
        _PHONE_CUES,
    ),
)
BASE_KINDS = tuple(recogniser.kind for recogniser in RECOGNISERS[:4])


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of each row: ``kind``, ``start``, ``end`` and ``score``.

    Spans are sorted by start, then by kind as in ``RECOGNISERS``; kinds may overlap. A null or
    empty text has none. Every row is judged alone, also with a null or repeated id, and other
    columns are ignored. No rows give no rows.
    """
    return docs.select(
        "doc_id", find_pii_spans(F.col("text"), min_score).alias("spans")
    )


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace the spans in ``text`` with labels such as ``[EMAIL]``. Null stays null.

    All rows and all other columns are kept as they are.
    """
    text = F.col("text")
    masked = evaluate_once(
        find_pii_spans(text, min_score), lambda spans: mask_spans(text, spans)
    )
    return docs.withColumn("text", masked)


def find_pii_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """The confirmed spans of a text that score at least ``min_score``."""
    # Every kind has a digit or an at sign, which spares most prose all other patterns.
    found = F.when(
        text.rlike("[0-9@]"),
        F.concat(
            *(
                _score_valid_matches(text, place, each)
                for place, each in enumerate(RECOGNISERS)
            )
        ),
    )
    kept = F.sort_array(F.filter(found, lambda span: span["score"] >= min_score))
    return F.coalesce(
        F.transform(kept, lambda span: span.dropFields("place")), F.array()
    )


def _score_valid_matches(text: Column, place: int, recogniser: Recogniser) -> Column:
    def scored(match: Column) -> Column:
        def near(words: str) -> Column:
            return match["context"].rlike(rf"(?iU)\b(?:{words})\b").cast("int")

        change = _CUE_BONUS * near(recogniser.cues) - _NEGATIVE_CUE_PENALTY * near(
            _NEGATIVE_CUES
        )
        return F.struct(
            match["start"].alias("start"),
            F.lit(place).alias("place"),
            match["end"].alias("end"),
            F.lit(recogniser.kind).alias("kind"),
            F.round(F.least(recogniser.score + change, F.lit(1.0)), 2).alias("score"),
        )

    proposed = matches(text, recogniser.pattern, recogniser.needs, CONTEXT_CHARACTERS)
    return F.transform(
        F.filter(proposed, lambda each: recogniser.is_valid(each["value"])), scored
    )
