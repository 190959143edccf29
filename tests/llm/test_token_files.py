"""Test that token ids match the tokenizer and round-trip through range coding and token files."""

import json
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemesh.llm import range_coder, tokenizing
from tastemesh.llm.jobs import STORAGE_TOKENIZER, TRAINING_TOKENIZER, stored_token_ids
from tastemesh.llm.token_files import (
    CorruptBlockError,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from tastemesh.llm.tokenizing import PieceEncoder, TokenIds, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

_FRAGMENTS = [*"ab Z'.,!\n\t1é́  \u0085\x1fİΣ日", "'s", "  ", "<|endoftext|>"]


def _assert_encodes_as(
    encoder: PieceEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def _expected_rows(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORAGE_TOKENIZER))
    offset = 0
    expected = []
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc_id, offset, len(ids), checksum, ids))
        offset += len(ids)
    return expected


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, TRAINING_TOKENIZER])
def test_cached_piece_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 5_000)
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text()
    encoder = PieceEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    trailing_whitespace_texts = ["\n\n", "a\u00a0 ", "a\n\n<|endoftext|>"]
    _assert_encodes_as(
        encoder, tokenizer, [*trailing_whitespace_texts, *EDGE_CASE_TEXTS[1:]]
    )

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def check_encoding(texts):
        _assert_encodes_as(encoder, tokenizer, texts)

    check_encoding()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path(TRAINING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    _assert_encodes_as(
        PieceEncoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        EDGE_CASE_TEXTS[1:8],
    )


@pytest.mark.parametrize("count", [1, 2, 383, 385, 50_000])
@pytest.mark.parametrize("alphabet", [1, 2, 300, 200_000])
def test_range_coder_round_trips_ids(count, alphabet):
    ids = np.random.default_rng(count).integers(0, alphabet, count).astype(np.uint32)
    for block in (ids, np.sort(ids), np.maximum(ids, alphabet * 99 // 100)):
        assert np.array_equal(range_coder.decode(range_coder.encode(block)), block)


def test_each_context_order_improves_compression():
    def bits_per_id(ids: np.ndarray) -> float:
        return 8 * len(range_coder.encode(ids.ravel())) / ids.size

    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 32, (2, 60_000))
    assert bits_per_id(rng.geometric(0.5, 100_000)) < 2.4
    assert bits_per_id(np.column_stack([first, 32 + first])) < 5 / 2 + 0.9
    assert bits_per_id(np.column_stack([first, 32 + second, 64 + (first ^ second)])) < 5
    assert (
        bits_per_id(np.column_stack([first, 32 + second, 64 + np.roll(first, 7)])) > 6
    )


def test_unpack_block_detects_corruption():
    block = pack_block(
        np.array([7]), TokenIds(np.arange(900, dtype=np.uint32), np.array([0, 900]))
    )
    # The blocks below are corrupted on purpose.
    bit_flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in (0, 21, 30, 500)
    ]
    for corrupted in (*bit_flipped, block[:-1], block[:10]):
        with pytest.raises(CorruptBlockError):
            unpack_block(corrupted)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, output, many_partitions):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 200) for seed in range(40))]
    rows = [((i * 37) % 101 - 50, text) for i, text in enumerate(texts)]
    rows += [rows[3], (2**62, "b"), (2**62, "a")]
    docs_df = documents(spark, [*rows, (None, "no id")])
    write_token_files(
        docs_df, output, resolve_tokenizer_path(STORAGE_TOKENIZER), 2, block_bytes=3000
    )
    manifest_df = spark.read.parquet(f"{output}/manifest")
    assert manifest_df.count() > manifest_df.select("file").distinct().count() > 1

    Path(output, "files", "of-a-lost-attempt.tokens").write_bytes(b"unfinished")
    assert collect_sorted_rows(read_token_files(spark, output)) == _expected_rows(rows)


def test_write_accepts_special_characters_in_path_and_rejects_existing_output(
    spark, tmp_path
):
    args = (
        documents(spark, ["a"]),
        str(tmp_path / "é #1"),
        resolve_tokenizer_path(STORAGE_TOKENIZER),
    )
    write_token_files(*args, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(*args, end_id=2)
    assert read_token_files(spark, args[1]).count() == 1


def test_empty_input_returns_no_rows(spark, output):
    write_token_files(
        documents(spark, []), output, resolve_tokenizer_path(STORAGE_TOKENIZER), 2
    )
    assert read_token_files(spark, output).isEmpty()


def test_job_stores_token_ids_for_sample_documents(spark, small, sample_texts):
    expected = [row[:4] for row in _expected_rows(list(sample_texts.items()))]
    assert collect_sorted_rows(stored_token_ids(spark, small)) == expected
