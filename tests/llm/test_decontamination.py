"""Test suffix arrays and benchmark decontamination against brute-force implementations."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tastemesh.llm.decontamination import (
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from tastemesh.llm.jobs import contamination_report
from tastemesh.llm.suffix_arrays import build_suffix_array
from tastemesh.sources.schemas import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

_RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def _words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def _make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )


def brute_force_contamination(texts: dict, items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(words := _words(text)) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    results = []
    for doc_id, words in zip(texts, map(_words, texts.values())):
        hit_positions, matched_item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_item_ids),
                contaminated,
            )
        )
    return results


def read_benchmark_items(source: str) -> list[tuple]:
    return list(zip(*pq.read_table(f"{source}/benchmark.parquet").to_pydict().values()))


@given(st.lists(st.integers(0, 2)))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


def test_contamination_matches_brute_force(spark):
    item_words = [f"q{i}" for i in range(40)]
    items = [
        (10, " ".join(item_words)),
        (9, "Twin-text"),
        (9, "twin text"),
        (-3, "ha " * 30),
    ]
    items += [(4, None), (5, "?!"), (6, "É İ ß"), (7, " ".join(item_words[20:33]))]
    texts = [
        *EDGE_CASE_TEXTS,
        ", ".join(item_words).upper(),
        " ".join(item_words[:12]),
        " ".join(item_words[12:24]),
        " ".join([*item_words[:14], "gap", *item_words[20:]]),
        " ".join(item_words[:13]) + " pad" * 247,
        " ".join(item_words[:13]) + " pad" * 248,
        "ha " * 5000,
    ]
    benchmark_df = _make_benchmark_df(spark, [*items, (None, "one")])
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, shard_bytes=2000
    )
    assert collect_sorted_rows(
        result_df, *_RESULT_COLUMNS
    ) == brute_force_contamination(dict(enumerate(texts)), items)
    longest_matches = collect_sorted_rows(
        result_df, "doc_id", "longest_match", "longest_match_start"
    )
    assert longest_matches[10:14] == [
        (10, 40, 0),
        (11, 0, None),
        (12, 0, None),
        (13, 20, 15),
    ]


def test_longest_matches_are_found_across_shards(spark):
    rng = random.Random(2)
    texts = [rng.choices("abc", k=rng.randrange(30)) for _ in range(25)]
    items = [rng.choices("abcd", k=15) for _ in range(5)] + [texts[7], []]
    expected = []
    for item_id, item in enumerate(map("".join, items)):
        for start in range(len(item)):
            occurrences = [
                (start - end, doc_id, text.find(item[start:end]))
                for end in range(start + 1, len(item) + 1)
                for doc_id, text in enumerate(map("".join, texts))
                if item[start:end] in text
            ]
            expected += [
                (item_id, start, -neg_length, *location)
                for neg_length, *location in sorted(occurrences)[:1]
            ]
    docs_df = documents(spark, [" ".join(text) for text in texts]).repartition(3)
    benchmark_df = _make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    assert (
        collect_sorted_rows(
            find_longest_matches(docs_df, benchmark_df, shard_bytes=100)
        )
        == expected
    )


def test_remove_contaminated_preserves_clean_rows_and_schema(spark):
    leaked_text = generate_text(1, 20)
    docs_df = documents(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, leaked_text),
            (2, None),
            (2, None),
            (None, "a"),
        ],
    )
    clean_df = remove_contaminated(
        docs_df, _make_benchmark_df(spark, [(0, leaked_text)])
    )
    assert clean_df.schema == docs_df.schema
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, "a"),
        (2, None),
        (2, None),
    ]


def test_find_contamination_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), _make_benchmark_df(spark, [(0, "a")])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, ["a b"]), _make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result_df, *_RESULT_COLUMNS) == [(0, 2, 0, [], False)]


def test_contamination_report_matches_brute_force_on_sample_data(
    spark, small, sample_texts
):
    expected = []
    for *id_and_counts, item_ids, contaminated in brute_force_contamination(
        sample_texts, read_benchmark_items(small)
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((*id_and_counts, len(item_ids), digest, contaminated))
    assert any(row[-1] for row in expected)
    assert [
        row[:6] for row in collect_sorted_rows(contamination_report(spark, small))
    ] == expected
