"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemesh.llm.linking import find_spanning_links
from tastemesh.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from tastemesh.llm.shingles import estimate_test, jaccard_test
from tastemesh.operators.groups import min_reachable_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import collect_sorted_rows


def brute_force_duplicate_groups(
    texts: dict[int, str | None], width: int
) -> list[tuple]:
    shingles = {}
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def _apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("width, tile_documents", [(2, 12), (5, 512)])
def test_duplicate_groups_match_brute_force(
    spark, many_partitions, width, tile_documents
):
    rng = random.Random(1)
    base_text = generate_text(1, 120)
    edit_chain = [generate_text(2, 150)]
    for _ in range(30):
        edit_chain.append(_apply_random_edits(edit_chain[-1], 2, rng))
    distinct_words = [f"w{i}" for i in range(10)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *(_apply_random_edits(base_text, rng.randrange(12), rng) for _ in range(90)),
        *(
            f"{generate_text(3, 60)} {generate_text(seed, seed)}"
            for seed in range(4, 50)
        ),
        *(" ".join(distinct_words[: width + extra]) for extra in (2, 3, 4)),
        "ONE",
        EDGE_CASE_TEXTS[-2].upper() + " more",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, texts), width, tile_documents=tile_documents
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(
        dict(enumerate(texts)), width
    )


def test_large_duplicate_group_needs_few_comparisons_per_document(spark):
    comparison_count = spark.sparkContext.accumulator(0)
    make_jaccard_predicate = partial(jaccard_test, width=2, percent=80)

    def make_counting_predicate(texts):
        is_similar = make_jaccard_predicate(texts)
        return lambda left, right: comparison_count.add(len(left)) or is_similar(
            left, right
        )

    ids_df = spark.range(3000).toDF("doc_id")
    members_df = ids_df.withColumns({"group": F.lit(7), "load": F.lit(1 / 200)})
    texts_df = ids_df.withColumn(
        "payload", F.concat_ws(" ", F.lit(generate_text(1, 50)), "doc_id")
    )
    components_df = min_reachable_ids(
        find_spanning_links(members_df, texts_df, make_counting_predicate),
        "doc_id",
        "label",
    )
    assert collect_sorted_rows(components_df) == [
        (doc_id, 0) for doc_id in range(1, 3000)
    ]
    assert comparison_count.value < 2 * 3000


def test_jaccard_estimate_uses_bottom_k_of_union():
    sketches = pa.array([[1, 2, 3, 9], [1, 2, 4, 9], [1, 2]], pa.list_(pa.float32()))
    left = np.array([0, 0, 2])
    right = np.array([1, 2, 2])
    assert estimate_test(sketches, 4, 0.5)(left, right).tolist() == [True, True, True]
    assert estimate_test(sketches, 4, 0.51)(left, right).tolist() == [
        False,
        False,
        True,
    ]


def test_deduplication_keeps_lowest_id_per_group_and_all_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (3, ""),
        (4, ""),
        (None, "a b"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
        (3,),
        (4,),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
