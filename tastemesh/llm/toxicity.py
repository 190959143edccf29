"""Toxicity scoring with weak supervision.

1. Labeling functions (voters) are applied to each document: built-in lexicons and regex patterns,
   plus lexicons mined from any available labels.
2. A label model estimates the voters' accuracies and correlations from the votes on all documents.
3. A linear classifier over terms and votes is trained on the label model's soft labels. It also
   learns terms that no voter covers, through co-occurrence.

Weights are non-negative, so benign words cannot cancel out a toxic term.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.corpus import (
    Batches,
    Columns,
    map_texts,
    filter_texts,
    map_batches,
    rebatch_by_text_size,
    select_texts,
)
from tastemesh.llm.label_model import LabelModel, fit_label_model, sigmoid
from tastemesh.llm.numbering import sizes_to_offsets
from tastemesh.llm.voters import Terms, Voters, build_standard_voters
from tastemesh.operators.joins import broadcast_if_small
from tastemesh.operators.ordering import top_k
from tastemesh.sources.scratch import materialize

THRESHOLD = 0.7

# Maximum number of documents used to train the classifier.
MAX_EXAMPLES = 40_000

# Minimum log-likelihood ratio for a discriminative term (about five toxic mentions).
_MIN_EVIDENCE = 9.0

_NUM_EPOCHS = 60
_L1_PENALTY, _L2_PENALTY = 0.1, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity classifier. ``weights`` has one entry per term, then one per voter."""

    voters: Voters
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        batch = Terms(texts)
        rows, features = _extract_features(batch, self.terms, self.voters.vote(batch))
        return sigmoid(
            self.bias + np.bincount(rows, self.weights[features], len(texts))
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, most_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on ``docs`` and ``labels`` (``doc_id``, ``toxic``). Labels may be empty.

    Lexicons are mined from all labelled documents and the label model is fitted on all documents.
    Only the classifier uses a sample, of at most ``most_examples`` documents. Null labels are
    treated as unknown, and multiple labels for a document resolve to the maximum. Null text is
    treated as empty, rows are not deduplicated, and other columns are ignored. If ``docs`` is
    empty, the model always returns the prior of 0.1.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("double").alias("toxic")
    )
    texts = select_texts(docs)
    labelled = texts.join(broadcast_if_small(doc_labels.dropna()), "doc_id", "left")
    voters = build_standard_voters(*_mine_terms(labelled.where(F.isnotnull("toxic"))))
    label_model, num_docs = _train_label_model(labelled, voters)

    sample = _sample_with_soft_labels(
        texts, num_docs, most_examples, voters, label_model
    )
    learned_terms = (
        _find_discriminative_terms(sample, label_model.shares[1])
        .toArrow()["term"]
        .to_pylist()
    )
    terms = sorted({*voters.terms, *learned_terms})
    weights, bias = _fit_classifier(
        sample, voters, terms, label_model.shares[1], most_examples
    )
    return ToxicityModel(voters, label_model, terms, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Null text is scored as empty. Null and duplicate ids are passed through, other columns are
    ignored, and empty input yields an empty result.
    """
    return map_texts(docs, lambda texts: [model.score(texts)], "score double")


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return filter_texts(docs, lambda texts: model.score(texts) < threshold)


def _mine_terms(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Mine toxic words and stems from labels as (primary, secondary) lists, strongest first.

    A term is primary if it is the top-ranked word or stem of at least one toxic text. Secondary
    terms get a separate voter, so that words which merely co-occur with an insult in a heavily
    duplicated text cannot lower the estimated accuracy of the primary terms.
    """

    def explode_terms(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            for rows, terms in Terms(batch["text"]).by_form():
                yield batch["version"].take(rows), terms

    num_docs, num_toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not num_toxic:
        return [], []
    term_scores = materialize(
        _find_discriminative_terms(labelled, (num_toxic + 1) / (num_docs + 2))
    )
    toxic_texts = labelled.where(F.col("toxic") > 0.5).select(
        "text", F.xxhash64("text").alias("version")
    )
    mentions = (
        map_batches(toxic_texts, explode_terms, "version bigint, term string")
        .join(term_scores, "term")
        .withColumn("is_stem", F.col("term").endswith("*"))
        .distinct()
    )
    sort_order = [F.desc("evidence"), F.desc(F.length("term")), "term"]
    top_terms = top_k(mentions, ["version", "is_stem"], sort_order, 1)
    primary_terms = {
        row["term"] for row in top_terms.select("term").distinct().collect()
    }
    terms = [row["term"] for row in term_scores.orderBy(*sort_order).collect()]
    secondary_terms = [term for term in terms if term not in primary_terms]
    return [term for term in terms if term in primary_terms], secondary_terms


def _find_discriminative_terms(texts: DataFrame, prior: float) -> DataFrame:
    """Return each ``term`` found almost exclusively in ``toxic`` texts, with its ``evidence``."""

    def count_terms(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            yield Terms(batch["text"]).tally(batch["toxic"].to_numpy())

    # A discriminative term is modelled as having 50x fewer clean mentions than the average term.
    toxic_llr = math.log((1 - (1 - prior) / 50) / prior)
    clean_llr = -math.log(50)
    evidence = F.round(toxic_llr * F.sum("toxic") + clean_llr * F.sum("clean"), 3)
    by_term = map_batches(
        texts, count_terms, "term string, toxic double, clean double"
    ).groupBy("term")
    return by_term.agg(evidence.alias("evidence")).where(
        F.col("evidence") >= _MIN_EVIDENCE
    )


def _train_label_model(labelled: DataFrame, voters: Voters) -> tuple[LabelModel, int]:
    """Fit the label model and return it with the document count.

    Only one count per (vote pattern, label) is collected to the driver: at most 3 * 2 ** 18 rows.
    """
    voter_bits = 1 << np.arange(len(voters.names))

    def encode_votes(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            yield voters.vote(Terms(batch["text"])) @ voter_bits, batch["toxic"]

    vote_masks = map_batches(labelled, encode_votes, "votes bigint, toxic double")
    pattern_counts = vote_masks.groupBy("votes", "toxic").count().toArrow()
    sorted_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("toxic", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in sorted_counts.columns)
    return fit_label_model(patterns[:, None] & voter_bits > 0, counts, labels), int(
        counts.sum()
    )


def _extract_features(
    batch: Terms, terms: list[str], votes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse binary feature matrix as (row indices, feature indices)."""
    (term_rows, term_ids), (vote_rows, voter_ids) = batch.find(terms), np.nonzero(votes)
    return np.append(term_rows, vote_rows), np.append(term_ids, len(terms) + voter_ids)


def _sample_with_soft_labels(
    texts: DataFrame,
    num_docs: int,
    sample_size: int,
    voters: Voters,
    label_model: LabelModel,
) -> DataFrame:
    """Sample about ``sample_size`` texts, with hash bucket ``lot`` and soft label ``toxic``."""

    def add_soft_labels(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            yield *batch.columns, label_model.posterior(
                voters.vote(Terms(batch["text"]))
            )

    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(num_docs, 1))).alias("lot")
    sample = texts.select(bucket, "text").where(F.col("lot") < sample_size)
    return materialize(
        map_batches(sample, add_soft_labels, "lot bigint, text string, toxic double")
    )


def _fit_classifier(
    sample: DataFrame,
    voters: Voters,
    terms: list[str],
    prior: float,
    most_examples: int,
) -> tuple[np.ndarray, float]:
    def featurize(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            batch_terms = Terms(batch["text"])
            rows, features = _extract_features(
                batch_terms, terms, voters.vote(batch_terms)
            )
            offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
            features_by_row = features[np.argsort(rows, kind="stable")].astype(np.int32)
            yield batch["lot"], batch["toxic"], pa.ListArray.from_arrays(
                offsets, features_by_row
            )

    featurized = map_batches(
        sample, featurize, "lot bigint, target double, features array<int>"
    )
    examples = featurized.orderBy(*featurized.columns).limit(most_examples).toArrow()
    feature_lists = examples["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    rows = feature_lists.value_parent_indices().to_numpy()[
        np.argsort(features, kind="stable")
    ]
    feature_counts = np.bincount(features, minlength=len(terms) + len(voters.names))
    rows_by_feature = [
        rows[start:end] for start, end in pairwise(sizes_to_offsets(feature_counts))
    ]
    return _coordinate_descent(rows_by_feature, examples["target"].to_numpy(), prior)


def _coordinate_descent(
    rows_by_feature: list[np.ndarray], targets: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative elastic-net logistic regression with damped coordinate-wise Newton steps.

    ``rows_by_feature`` lists the examples in which each feature is active. A pseudo-example with
    no features and the class ``prior`` as its target keeps the bias finite.
    """
    targets, weights = np.append(targets, prior), np.zeros(len(rows_by_feature))
    logits = np.full(len(targets), math.log(prior / (1 - prior)))
    active = sorted(
        np.flatnonzero(list(map(len, rows_by_feature))),
        key=lambda i: -len(rows_by_feature[i]),
    )

    def newton_step(rows: np.ndarray | slice, penalty_grad: float) -> float:
        probs = sigmoid(logits[rows])
        gradient = (targets[rows] - probs).sum() - penalty_grad
        hessian = probs @ (1 - probs)
        return min(1, max(-1, gradient / (hessian + _L2_PENALTY)))

    for _ in range(_NUM_EPOCHS):
        for feature in active:
            penalty_grad = _L1_PENALTY + _L2_PENALTY * weights[feature]
            delta = max(
                newton_step(rows_by_feature[feature], penalty_grad), -weights[feature]
            )
            weights[feature] += delta
            logits[rows_by_feature[feature]] += delta
        logits += newton_step(slice(None), 0)
    return weights, float(logits[-1])
