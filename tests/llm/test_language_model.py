"""Test the n-gram trie against a dict-based model, and its compact encodings against plain arrays."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import parcels
from tastemesh.llm.elias_fano import MonotoneSequence, encode_monotone
from tastemesh.llm.files import load_arrays
from tastemesh.llm.jobs import language_model_scores
from tastemesh.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from tastemesh.llm.ngram_trie import DISCOUNT, Trigrams, log_probabilities
from tastemesh.llm.numbering import hash_partition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    generate_text,
    words_of,
)
from tests.support import collect_sorted_rows


def _trigrams(text: str | None) -> list[tuple]:
    tokens = ["", "", *words_of(text), ""]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class _ReferenceModel:
    """Dict-based reference trigram model with interpolated Kneser-Ney smoothing."""

    def __init__(self, texts):
        trigram_counts = Counter(
            trigram for text in texts for trigram in _trigrams(text)
        )
        self.words = Counter()
        self._after = defaultdict(Counter)
        for (prev2, prev1, word), count in trigram_counts.items():
            self.words[word] += count
            self._after[prev2, prev1][word] += count
            self._after[prev1][word] += 1
        self._totals = {
            context: counts.total() for context, counts in self._after.items()
        }
        self._mass = self.words.total() + 0.5 * (len(self.words) + 1)

    def scores(self, text: str | None) -> dict:
        base_score = score = 0
        for prev2, prev1, word in (trigrams := _trigrams(text)):
            prob = (self.words[word] + 0.5) / self._mass
            base_score += math.log10(prob)
            for context in (prev1, (prev2, prev1)):
                if successor_counts := self._after.get(context):
                    discounted_count = max(successor_counts[word] - DISCOUNT, 0)
                    prob = (
                        discounted_count + DISCOUNT * len(successor_counts) * prob
                    ) / self._totals[context]
            score += math.log10(prob)
        return {
            "n_tokens": len(trigrams),
            "n_known": sum(word in self.words for *_, word in trigrams),
            "base_score": pytest.approx(base_score),
            "score": pytest.approx(score, abs=0.03 + 0.002 * len(trigrams)),
        }


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**61), min_size=1),
    st.integers(1, 2**40),
)
def test_monotone_sequence_lookups_match_sorted_array(numbers, divisor):
    values = np.sort(numbers) // divisor
    sequence = MonotoneSequence(encode_monotone(values))
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**62]])
    indices, is_exact_match = sequence.successor(targets)
    assert np.array_equal(sequence.at(np.arange(len(values))), values)
    assert np.array_equal(indices, values.searchsorted(targets))
    assert np.array_equal(is_exact_match, np.isin(targets, values))


def test_monotone_sequences_are_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert 8 * len(encode_monotone(values)) / len(values) < 2 + 10 + 0.1


def test_pack_by_route_round_trips_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(parcels, "CHUNK_ENTRIES", 2)
    columns = np.array([[0, 1, 2, 3], [-(2**63), 2**63 - 1, -1, 300]])
    routes, packed = parcels.pack_by_route(np.array([70_000, 5, 70_000, 5]), *columns)
    duplicated_batch = pa.record_batch(
        {"route": [*routes, *routes], "parcel": packed * 2}
    ).sort_by("route")
    unpacked = [
        (route, chunk.tolist())
        for route, chunk in parcels.unpack_by_route(iter([duplicated_batch]))
    ]
    odd_entries = columns[:, 1::2].tolist()
    even_entries = columns[:, ::2].tolist()
    assert unpacked == [
        (5, odd_entries),
        (5, odd_entries),
        (70_000, even_entries),
        (70_000, even_entries),
    ]


def test_multi_stage_shuffle_does_not_change_scores(spark, tmp_path, monkeypatch):
    docs_df = documents(spark, [generate_text(seed, 300) for seed in range(20)])
    scores = []
    for fan_out in (1024, 3):
        monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
        model = train_language_model(
            docs_df, str(tmp_path / str(fan_out)), shard_tokens=500
        )
        scores.append(collect_sorted_rows(score_texts(docs_df, model)))
    assert model.shards > 3 * 3 and scores[0] == scores[1]


def test_edge_case_scores_match_reference(spark, output, many_partitions):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 300) for seed in range(1, 30)),
    ]
    train_language_model(
        documents(spark, train_texts), output, 40_000, words_per_part=1500
    )
    model = load_language_model(spark, output)
    reference = _ReferenceModel(train_texts)
    assert model.shards > 1 and model.vocabulary.parts > 1

    texts = [*train_texts, generate_text(99, 500, 50_000), "never seen before"]
    rows = collect_by_key(
        score_texts(
            documents(spark, [*texts, (None, "a"), (-1, "a"), (-1, "a")]), model
        )
    )
    assert rows.pop(-1)["n_tokens"] == 4
    assert rows == {
        doc_id: {"doc_id": doc_id, **reference.scores(text)}
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("shard_tokens", [150, 2000])
def test_scores_match_reference_when_words_span_shards(spark, output, shard_tokens):
    train_texts = [
        generate_text(seed, 150, 1000).replace(" ", " the ") for seed in range(20)
    ]
    # A frequent word with a single successor leaves some of its bigram partitions empty.
    train_texts += [generate_text(20, 400, 1000).replace(" ", " ad hoc "), *[""] * 40]
    train_language_model(documents(spark, train_texts), output, shard_tokens)
    model = load_language_model(spark, output)
    reference = _ReferenceModel(train_texts)

    unseen_texts = [
        generate_text(99, 200).replace(" ", f" {hot_word} ")
        for hot_word in ("the", "ad", "hoc")
    ]
    texts = [*train_texts, *unseen_texts]
    rows = collect_by_key(score_texts(documents(spark, texts), model))
    assert rows == {
        doc_id: {"doc_id": doc_id, **reference.scores(text)}
        for doc_id, text in enumerate(texts)
    }


def test_hot_word_spans_shards_and_probabilities_sum_to_one(spark, output):
    texts = [generate_text(seed, 400, 3000).replace(" ", " the ") for seed in range(30)]
    model = train_language_model(documents(spark, texts), output, shard_tokens=4000)
    trigrams, *_ = model.trigrams(pa.array(texts))
    hot_word_roots = trigrams.root[np.roll(trigrams.word, 1) == trigrams.word[1]]
    assert len(set(hash_partition(hot_word_roots, model.shards))) > model.shards / 2

    word_ids = np.append(np.unique(trigrams.word), 0)
    for root, prev2 in zip(trigrams.root[:12], trigrams.older):
        queries = Trigrams(
            np.full_like(word_ids, root), np.full_like(word_ids, prev2), word_ids
        )
        trie = load_arrays(
            model.shard_file(hash_partition(queries.root, model.shards)[0])
        )
        total_prob = (
            10 ** log_probabilities(trie, queries, model.backoff_logs(queries))
        ).sum()
        assert total_prob == pytest.approx(1, abs=0.02)


def test_training_and_scoring_handle_empty_inputs(spark, output):
    model = train_language_model(documents(spark, []), output)
    assert Path(output, "trie", "0.arrow").exists()
    assert score_texts(documents(spark, []), model).isEmpty()
    assert tuple(score_texts(documents(spark, ["a b"]), model).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
    )


def test_job_beats_unigram_baseline_on_held_out_documents(spark, small, sample_texts):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    reference = _ReferenceModel(
        text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids
    )
    rows = collect_by_key(language_model_scores(spark, small))
    constant_columns = {"train_tokens": reference.words.total()}
    assert rows == {
        doc_id: {
            "doc_id": doc_id,
            "held_out": doc_id in held_out_ids,
            **constant_columns,
            **reference.scores(text),
        }
        for doc_id, text in sample_texts.items()
    }
    assert (
        sum(
            rows[doc_id]["score"] - rows[doc_id]["base_score"]
            for doc_id in held_out_ids
        )
        > 0
    )
