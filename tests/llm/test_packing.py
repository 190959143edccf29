"""Test that sequence packing assigns each piece one slot, leaves no gaps and needs little padding."""

import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemesh.llm.jobs import TRAINING_TOKENIZER, packed_sequences
from tastemesh.llm.packing import assemble_sequences, pack_documents
from tastemesh.llm.packing_plan import (
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_sequences,
)
from tastemesh.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def count_sequences(slots: list[tuple], capacity: int) -> int:
    """Count sequences, asserting that (sequence, offset, length) slots are contiguous from 0 and fit."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            piece_tokens = token_ids[max(end - capacity, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    checksum,
                )
            )
    return sorted(pieces)


def _count_planned_sequences(histogram: np.ndarray) -> int:
    slots = []
    assigned_counts = np.zeros_like(histogram)
    for run in plan_sequences(histogram):
        assert run.first_rank == assigned_counts[run.length]
        assigned_counts[run.length] += run.sequences * run.per_sequence
        slots += [
            (
                run.first_sequence + sequence_index,
                run.offset + slot_index * run.length,
                run.length,
            )
            for sequence_index in range(run.sequences)
            for slot_index in range(run.per_sequence)
        ]
    assert np.array_equal(assigned_counts, histogram)
    return count_sequences(slots, len(histogram) - 1)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=24))
def test_plan_assigns_one_slot_per_piece(counts):
    _count_planned_sequences(np.array([0, *counts]))


def test_plan_finds_optimal_packing_that_best_fit_misses():
    # Best-fit packing pairs the length-40 pieces, wastes 20 tokens per pair and needs 1,167 sequences.
    histogram = np.bincount([40] * 1000 + [30] * 2000, minlength=101)
    assert _count_planned_sequences(histogram) == 1000


def test_pattern_counts_solve_nonnegative_least_squares():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 500, 48))
    patterns = enumerate_full_patterns(histogram)
    packing_matrix = np.stack(
        [np.bincount(pattern, minlength=49) for pattern in patterns], 1
    )[1:]
    pattern_counts = fit_pattern_counts(patterns, histogram)
    gradient = packing_matrix.T @ (histogram[1:] - packing_matrix @ pattern_counts)
    assert (patterns.sum(1) == 48).all() and pattern_counts.min() >= 0
    assert gradient.max() < 0.1 and gradient[pattern_counts > 0].min() > -0.5


def test_padding_overhead_is_negligible_for_realistic_lengths():
    lengths = np.random.default_rng(2).lognormal(6.5, 1, 60_000).astype(int) % 2048 + 1
    assert (
        _count_planned_sequences(np.bincount(lengths, minlength=2049))
        < 1.001 * lengths.sum() / 2048
    )


@pytest.mark.parametrize("capacity", [4, 64])
def test_edge_case_documents_are_split_and_packed(spark, many_partitions, capacity):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(60))]
        )
    )
    rows.append(rows[4])
    docs_df = documents(spark, [*rows, (None, "no id")])
    packed_df = pack_documents(
        docs_df, resolve_tokenizer_path(TRAINING_TOKENIZER), 0, capacity
    )
    assert collect_sorted_rows(packed_df, *PIECE_COLUMNS) == expected_pieces(
        rows, capacity
    )
    count_sequences(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), capacity
    )


def test_assembled_sequences_contain_token_ids_at_piece_offsets(spark):
    texts = [generate_text(seed, seed) for seed in range(20)]
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    packed_df = pack_documents(
        documents(spark, texts), tokenizer_path, 0, 64, with_ids=True
    )
    token_ids_by_doc = {
        doc_id: token_ids[start:end]
        for _, token_ids, doc_ids, offsets in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], None])
    }
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert token_ids_by_doc == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in enumerate(encodings)
    }


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_path(TRAINING_TOKENIZER), 0
    ).isEmpty()


def test_job_packs_sample_documents_near_optimally(spark, small, sample_texts):
    packed_df = packed_sequences(spark, small)
    slots = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    assert collect_sorted_rows(packed_df, *PIECE_COLUMNS) == expected_pieces(
        list(sample_texts.items()), 2048
    )
    assert count_sequences(slots, 2048) < sum(length for *_, length in slots) / 2048 + 2
