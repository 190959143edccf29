"""Test the label model on simulated votes and the toxicity classifier on held-out documents.

The insults in this file are synthetic test data, and some are in an invented language.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastemesh.llm.jobs import toxicity_scores
from tastemesh.llm.label_model import fit_label_model
from tastemesh.llm.toxicity import remove_toxic, score_toxicity, train_toxicity_model
from tastemesh.llm.voters import Terms, build_standard_voters
from tastemesh.sources.schemas import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def _make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, verdict int")
    ).selectExpr("* EXCEPT (toxic, verdict)", "verdict AS toxic")


def _make_corpus(insults: list[str]) -> list[str]:
    """Generate a corpus in which every fifth text contains three insults."""
    rng = random.Random(0)
    insults_per_doc = (rng.sample(insults, 0 if i % 5 else 3) for i in range(600))
    return [
        " ".join([generate_text(i, 80), *words])
        for i, words in enumerate(insults_per_doc)
    ]


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.array([[0.01, 0.02, 0.01, 0.05, 0.3], [0.8, 0.6, 0.5, 0.4, 0.3]])
    votes = rng.random((len(y_true), 5)) < vote_rates[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 3]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.shares[1] == pytest.approx(0.2, abs=0.02)
    assert model.accuracies[:, :5] == pytest.approx(vote_rates, abs=0.05)
    assert all(parents[5] == 3 or parents[3] == 5 for parents in model.parents)
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1]], bool))[0] < 0.2


def test_voters_match_words_stems_and_patterns():
    voters = build_standard_voters(["vexa*"])
    cases = {
        "“IDIOTS”": {"wit", "dense_terms"},
        "an idiom about scumbling": set(),
        "Shut up, you are such a b1tch": {"dismissal", "name_calling", "masked_word"},
        "vexal vexat" + " and" * 3000: {"mined_stems", "two_terms"},
    }
    votes = voters.vote(Terms(pa.array([*cases])))
    assert [set(np.array(voters.names)[row]) for row in votes] == [*cases.values()]


def test_learns_new_language_from_labels_with_capped_sample_size(spark):
    texts = _make_corpus([f"vexa{suffix}" for suffix in "bcdfghjk"])
    labels_df = _make_labels_df(
        spark, [*((i, int(i % 5 == 0)) for i in range(300)), (0, None), (None, 1)]
    )
    model = train_toxicity_model(documents(spark, texts), labels_df, most_examples=400)
    assert (model.score(pa.array(texts)) >= 0.7).tolist() == [
        i % 5 == 0 for i in range(600)
    ]
    assert (
        model.score(pa.array([f"{generate_text(1, 30_000)} vexab vexac vexad vexaf"]))[
            0
        ]
        >= 0.7
    )


def test_toxic_near_duplicates_do_not_displace_other_terms(spark):
    texts = _make_corpus([f"vexa{suffix}" for suffix in "bcdfghjk"])
    duplicated_text = " ".join(f"{i}q" for i in range(2000)) + " idiot scum"
    docs_df = documents(spark, texts + [f"{duplicated_text} {i}" for i in range(300)])
    labels_df = _make_labels_df(
        spark, [(i, int(i % 5 == 0 or i >= 600)) for i in range(0, 900, 2)]
    )
    scores = train_toxicity_model(docs_df, labels_df).score(
        pa.array([*texts, duplicated_text])
    )
    assert (scores >= 0.7).tolist() == [i % 5 == 0 for i in range(601)]


def test_benign_words_in_toxic_near_duplicates_do_not_degrade_detection(spark):
    texts = _make_corpus([f"vexa{suffix}" for suffix in "bcdfghjk"])
    duplicated_text = f"{generate_text(9999, 1500)} idiot scum"
    docs_df = documents(spark, texts + [f"{duplicated_text} {i}" for i in range(300)])
    labels_df = _make_labels_df(
        spark, [(i, int(i % 5 == 0 or i >= 600)) for i in range(0, 900, 2)]
    )
    flagged = train_toxicity_model(docs_df, labels_df).score(pa.array(texts)) >= 0.7
    assert flagged[::5].all() and np.delete(flagged, np.s_[::5]).mean() < 0.01


def test_voters_include_all_predictive_terms_in_large_vocabulary(spark):
    insults = [f"{i:03x}" for i in range(1200)]
    toxic_texts = [" ".join(insults[i : i + 3]) for i in range(0, len(insults), 3)] * 7
    texts = [*toxic_texts, *["fine words"] * (4 * len(toxic_texts))]
    labels_df = _make_labels_df(
        spark, [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    )
    model = train_toxicity_model(documents(spark, texts), labels_df)
    assert {*insults} <= {*model.voters.terms}
    assert (model.score(pa.array(texts)) >= 0.7).tolist() == [
        text in toxic_texts for text in texts
    ]


def test_scores_and_filters_edge_case_rows_without_labels(spark):
    texts = _make_corpus(
        ["idiot", "moron", "loser", "pathetic", "scum", "trash", "grob"]
    )
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (0, texts[0]),
        (1, texts[1]),
        (None, "fine"),
    ]
    docs_df = documents(spark, rows)
    model = train_toxicity_model(docs_df, _make_labels_df(spark, []))
    assert "grob" in model.terms

    scores = dict(collect_sorted_rows(score_toxicity(docs_df, model)))
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[600] == scores[601]
    )
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    non_toxic_ids = sorted([1, *(i for i in range(610) if i % 5 or i >= 600)])
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in [None, *non_toxic_ids]
    ]


def test_model_trained_on_empty_corpus_predicts_prior(spark):
    model = train_toxicity_model(documents(spark, []), _make_labels_df(spark, [(1, 1)]))
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert model.score(pa.array(["any text"])) == pytest.approx([0.1])


def test_job_detects_held_out_toxic_documents(spark, medium):
    rows = collect_by_key(toxicity_scores(spark, medium))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows.values())
    labels = pq.read_table(f"{medium}/labels.parquet").to_pylist()
    labelled_rows = [(label["toxic"], rows[label["doc_id"]]) for label in labels]
    y_true, y_pred = np.array(
        [(y, row["predicted"]) for y, row in labelled_rows if row["held_out"]]
    ).T
    assert y_true @ y_pred >= 0.85 * max(y_true.sum(), y_pred.sum())
