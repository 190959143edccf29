"""Test PII and credential detection against reference regexes and hand-computed cases.

All addresses, numbers, keys and passwords in this file are synthetic.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tastemesh.llm import credentials, personal_data
from tastemesh.llm.corpus import read_corpus
from tastemesh.llm.credentials import find_credentials, link_parts
from tastemesh.llm.jobs import personal_data_report, secret_report
from tastemesh.llm.personal_data import find_personal_data, mask_personal_data
from tastemesh.llm.text_spans import matches, summarise_spans
from tastemesh.sources.schemas import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key, documents
from tests.support import collect_sorted_rows

ACCESS_ID = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "madeUp7Key/ForThis9Test+OnlyQZXJ"


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_reference_spans(text: str | None, kinds: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in kinds.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def _assert_summary_and_get_kinds(summary_df, texts: dict, kinds: dict) -> set[str]:
    """Assert that a summary matches ``find_reference_spans`` and return the detected kinds."""
    rows = collect_by_key(summary_df)
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans, row = find_reference_spans(text, kinds), rows[doc_id]
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [
            item for item in row["spans"].split(",") if item.split(":")[0] in kinds
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in kinds
        )
    return {kind for kind in kinds if any(row[f"n_{kind}"] for row in rows.values())}


def _generate_fuzz_texts(fragments: list[str]) -> list[str | None]:
    rng = random.Random(5)
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(600)),
    ]


def _collect_matches(df, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = collect_by_key(df)
    return [
        [
            (span["kind"], text[span["start"] : span["end"]])
            for span in rows[doc_id]["spans"]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_pii_spans_match_reference_on_fuzzed_text(spark):
    fragments = [
        *"a_@.-+ (1\n\U0001f600é",
        "b@c.d",
        "1.2",
        ".256",
        ".007",
        "+49 30",
        "0" * 11,
    ]
    texts = _generate_fuzz_texts([*fragments, " 4111 1111 1111 1111 "])
    spans_df = find_personal_data(documents(spark, texts))
    summary_df = spans_df.select(
        "doc_id", *summarise_spans(F.col("spans"), personal_data.BASE_KINDS)
    )
    assert _assert_summary_and_get_kinds(
        summary_df, dict(enumerate(texts)), PII_PATTERNS
    ) == {*PII_PATTERNS}


def test_secret_spans_match_reference_on_fuzzed_text(spark):
    fragments = [
        *"=: \"'x\n\U0001f600",
        "ToKeN",
        "toKen",
        "api_key=",
        "AKIA",
        "A1B2C3D4",
    ]
    texts = _generate_fuzz_texts([*fragments, "0123456789ab"])
    spans_df = find_credentials(documents(spark, texts))
    summary_df = spans_df.select(
        "doc_id", *summarise_spans(F.col("spans"), credentials.BASE_KINDS)
    )
    assert _assert_summary_and_get_kinds(
        summary_df, dict(enumerate(texts)), SECRET_PATTERNS
    ) == {*SECRET_PATTERNS}


@pytest.mark.parametrize(
    "job, kinds",
    [(personal_data_report, PII_PATTERNS), (secret_report, SECRET_PATTERNS)],
)
def test_report_jobs_match_reference_on_sample_documents(spark, medium, job, kinds):
    texts = dict(
        collect_sorted_rows(read_corpus(spark, medium, "documents"), "doc_id", "text")
    )
    assert _assert_summary_and_get_kinds(job(spark, medium), texts, kinds)


def test_extended_pii_kinds_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "pay to GB83 WEST 1234 5698 7654 32.": [],
        "my SSN is 219-09-9999": [("ssn", "219-09-9999")],
        "my SSN is 666-09-9999": [],
        "part 219-09-9999": [],
        "routing number 123456780": [("routing", "123456780")],
        "routing number 123456781": [],
        "Téléphone: (202) 555-0143": [("local_phone", "(202) 555-0143")],
        "call about order (202) 555-0143": [],
    }
    assert _collect_matches(
        find_personal_data(documents(spark, [*cases])), [*cases]
    ) == [*cases.values()]


def test_context_keywords_adjust_score(spark):
    texts = ["host 10.0.0.1", "10.0.0.1", "10.0.0.1 release", f"host{' ' * 40}10.0.0.1"]
    rows = collect_by_key(find_personal_data(documents(spark, texts)))
    assert [rows[doc_id]["spans"][0]["score"] for doc_id in range(4)] == [
        1.0,
        0.7,
        0.5,
        0.7,
    ]


def test_context_keyword_applies_to_all_nearby_matches(spark):
    ssns = [f"219-09-999{digit}" for digit in range(5)]
    cases = {
        f"SSN: {', '.join(ssns)}": f"SSN: [SSN], [SSN], [SSN], {ssns[3]}, {ssns[4]}",
        f"{ssns[0]}, {ssns[1]} (SSN)": "[SSN], [SSN] (SSN)",
        "routing 123456780, 123456780": "routing [ROUTING], [ROUTING]",
        "call (202) 555-0143 or (202) 555-0144": "call [LOCAL_PHONE] or [LOCAL_PHONE]",
    }
    masked_df = mask_personal_data(documents(spark, [*cases]))
    assert collect_sorted_rows(masked_df, "doc_id", "text") == [
        *enumerate(cases.values())
    ]


def test_context_window_includes_adjacent_matches(spark):
    rng = random.Random(7)
    texts = [
        "1" * 30,
        *("".join(rng.choices("12ab é\U0001f600", k=40)) for _ in range(100)),
    ]
    context_col = matches(F.col("text"), "[0-9]", context=6)["context"]
    rows = collect_by_key(
        documents(spark, texts).select("doc_id", context_col.alias("contexts"))
    )
    for doc_id, text in enumerate(texts):
        spans = (match.span() for match in re.finditer("[0-9]", text))
        assert rows[doc_id]["contexts"] == [
            f"{text[:start][-6:]} {text[end:][:6]}" for start, end in spans
        ]


def test_masking_replaces_only_detected_spans(spark):
    cases = [
        ("\U0001f600 a@example.org é 10.0.0.1", "\U0001f600 [EMAIL] é [IP]"),
        ("10.0.0.1@example.org, 4111 1111 1111 1111!", "[EMAIL], [CARD]!"),
        ("a@example.org " * 20_000, "[EMAIL] " * 20_000),
        *(
            (text, text)
            for text in [*EDGE_CASE_TEXTS, "1 " * 100_000, "a." * 100_000 + "@"]
        ),
    ]
    docs_df = documents(spark, [text for text, _ in cases])
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert collect_sorted_rows(masked_df, "doc_id", "text") == [
        (doc_id, case[1]) for doc_id, case in enumerate(cases)
    ]


def test_pii_report_plan_has_no_python_udf_or_shuffle(spark, small, capsys):
    personal_data_report(spark, small).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_weak_credential_parts_require_nearby_counterpart_in_same_scope(spark):
    access_match = ("access", ACCESS_ID)
    cases = {
        HIGH_ENTROPY_TOKEN: [],
        "user=alice host=db.example.org": [],
        f"{ACCESS_ID}\n{HIGH_ENTROPY_TOKEN}": [
            access_match,
            ("random", HIGH_ENTROPY_TOKEN),
        ],
        f"{ACCESS_ID}\n \n{HIGH_ENTROPY_TOKEN}": [access_match],
        f"{ACCESS_ID}\n[other]\n{HIGH_ENTROPY_TOKEN}": [access_match],
        f"{ACCESS_ID}{' ' * 300}{HIGH_ENTROPY_TOKEN}": [
            access_match,
            ("random", HIGH_ENTROPY_TOKEN),
        ],
        f"{ACCESS_ID}{' ' * 301}{HIGH_ENTROPY_TOKEN}": [access_match],
        f"{ACCESS_ID}\n{HIGH_ENTROPY_TOKEN * 40}": [
            access_match,
            ("random", HIGH_ENTROPY_TOKEN * 40),
        ],
        f"{HIGH_ENTROPY_TOKEN * 5000}\n{ACCESS_ID}": [
            ("random", HIGH_ENTROPY_TOKEN * 5000),
            access_match,
        ],
        f"token={'madeup' * 200}\nhost=db.example.org": [
            ("assign", f"token={'madeup' * 200}"),
            ("endpoint", "host=db.example.org"),
        ],
        "user=alice password=madeup12": [
            ("identifier", "user=alice"),
            ("assign", "password=madeup12"),
        ],
        "Server=db.example.org;Uid=alice;Pwd=a!b;": [
            ("endpoint", "Server=db.example.org"),
            ("identifier", "Uid=alice"),
            ("passphrase", "Pwd=a!b"),
        ],
        "see pg://al:x!y@db.example.org/a.": [
            ("endpoint", "pg://al:x!y@db.example.org/a"),
            ("url_login", "al:x!y"),
        ],
    }
    assert _collect_matches(find_credentials(documents(spark, [*cases])), [*cases]) == [
        *cases.values()
    ]


def test_interval_join_matches_brute_force(spark):
    randrange = random.Random(3).randrange
    starts = sorted(
        {
            (randrange(3), randrange(2), randrange(2) > 0, randrange(900))
            for _ in range(400)
        }
    )
    parts = [(*part, part[3] + randrange(4 if randrange(5) else 60)) for part in starts]
    schema = "doc_id bigint, scope int, is_secret boolean, start int, end int"
    parts_df = create_small_df(spark, parts, schema)

    def is_linked(doc_id, scope, is_secret, start, end):
        candidates = (
            part[3:] for part in parts if part[:3] == (doc_id, scope, not is_secret)
        )
        return any(
            max(other_start - end, start - other_end) <= 10
            for other_start, other_end in candidates
        )

    assert collect_sorted_rows(link_parts(parts_df, 10)) == [
        (*part, is_linked(*part)) for part in parts
    ]


@pytest.mark.parametrize(
    "find, ids", [(find_personal_data, [None, 1, 1]), (find_credentials, [1, 1])]
)
def test_handles_duplicate_rows_null_ids_and_empty_input(spark, find, ids):
    text = f"a@example.org {ACCESS_ID}"
    spans_df = find(documents(spark, [(1, text), (1, text), (None, text)]))
    assert collect_sorted_rows(spans_df.select("doc_id", F.size("spans"))) == [
        (doc_id, 1) for doc_id in ids
    ]
    assert find(documents(spark, [])).isEmpty()
