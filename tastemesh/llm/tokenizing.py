"""Encode texts as token ids with the ``tokenizers`` library, caching each distinct word's ids."""

import json
import os
import re
import zlib
from collections.abc import Callable
from itertools import pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tastemesh.kernels.arrays import spans
from tastemesh.llm.numbering import sizes_to_offsets
from tastemesh.llm.words import encode_words, from_utf8_buffer, to_utf8_buffer

# A worker clears its piece cache once the cached text exceeds this many bytes.
MEMO_BYTES = 24 << 20

# The split pattern of BPE tokenizers with end-of-word markers, and the normalisers used with it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Delimiters that always end a run of letters; bytes that may start whitespace or a special token.
_MARKS = b"\n.,;:!?"
_MAY_OPEN_NO_WORD = bytes([*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3])

_PIECES_PER_CALL = 64


class TokenIds(NamedTuple):
    """Concatenated token ids of all texts. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    def columns(self, with_ids: bool) -> list[list[int] | pa.Array]:
        """Return the columns of ``token_id_schema``, with one row per id sequence."""
        ids_u32 = self.ids.astype("<u4", copy=False)
        checksums = [
            zlib.crc32(ids_u32[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]
        id_lists = pa.ListArray.from_arrays(self.bounds, ids_u32.view("<i4"))
        return [checksums, id_lists] if with_ids else [checksums]


def token_id_schema(with_ids: bool) -> str:
    """Return the DDL schema for the ids' CRC-32 (over little-endian uint32) and optional ids."""
    return "ids_crc32 bigint, ids array<int>" if with_ids else "ids_crc32 bigint"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[pa.Array], TokenIds]:
    """Return a function that tasks call to encode whole texts and append ``end_id`` to each.

    The tokenizer file is broadcast, so only the driver needs access to it. Each worker caches its
    encoder in the broadcast value, which limits the encoder's lifetime to the job.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> TokenIds:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = PieceEncoder(broadcast.value["definition"])
        ids, offsets = broadcast.value["encoder"].encode(texts)
        return TokenIds(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return encode


class PieceEncoder:
    """Splits texts into pieces at pre-tokenizer boundaries and caches the token ids of each piece.

    The result is identical to encoding the whole text. Texts are left unsplit if the tokenizer is
    not known to split at these boundaries.
    """

    def __init__(self, definition: str):
        self._cuts_words = _splits_at_words(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of each text, without adding special tokens."""
        data, offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[1:-2] = _word_boundary_mask(data)
            # A text's trailing space does not belong to the first word of the next text.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = encode_words(
            from_utf8_buffer(data, boundaries), np.searchsorted(boundaries, offsets)
        )
        cache_indices = self._entries(pieces.vocabulary)
        starts = self._bounds[cache_indices]
        ends = self._bounds[cache_indices + 1]
        token_counts = (ends - starts)[pieces.ids]
        ids = self._ids[spans(starts[pieces.ids], token_counts)]
        return TokenIds(ids, sizes_to_offsets(token_counts)[pieces.bounds])

    def _forget(self) -> None:
        self._known = pa.chunked_array([], pa.string())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        if self._known.nbytes > MEMO_BYTES:
            self._forget()
        cache_indices = np.full(len(pieces), -1)
        positions = pc.index_in(self._known, pieces)
        cache_indices[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid().to_numpy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        starts_word = pc.match_substring_regex(pieces.take(misses), r"^[ \n][\pL\pN]")
        can_batch = starts_word.to_numpy(zero_copy_only=False) & self._cuts_words
        for selected, batch_size in (
            (misses[can_batch], _PIECES_PER_CALL),
            (misses[~can_batch], 1),
        ):
            cache_indices[selected] = len(self._known) + np.arange(len(selected))
            self._learn(pieces.take(selected), batch_size)
        return cache_indices

    def _learn(self, pieces: pa.Array, batch_size: int) -> None:
        """Encode pieces in concatenated batches, split the ids by token offset and cache them."""
        data, offsets = to_utf8_buffer(pieces)
        texts = from_utf8_buffer(data, np.append(offsets[:-1:batch_size], len(data)))
        ids, starts, token_counts = [], [], []
        for text in texts.to_numpy(zero_copy_only=False):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            starts += map(itemgetter(0), encoding.offsets)
            token_counts.append(len(encoding))
        char_offsets = sizes_to_offsets(pc.utf8_length(pieces).to_numpy())
        token_positions = np.array(starts, np.int64) + char_offsets[
            :-1:batch_size
        ].repeat(token_counts)
        ends = len(self._ids) + np.searchsorted(token_positions, char_offsets[1:])
        self._known = pa.chunked_array([*self._known.chunks, pieces])
        self._ids = np.append(self._ids, np.array(ids, np.uint32))
        self._bounds = np.append(self._bounds, ends)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag each interior byte that is whitespace before a word or a delimiter after one."""
    raw = data.tobytes()

    def is_in(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    after_letter = (data[:-2] | 0x20) - ord("a") < 26
    before_word = ~is_in(_MAY_OPEN_NO_WORD)[2:]
    return (is_in(b" \n")[1:-1] & before_word) | (is_in(_MARKS)[1:-1] & after_letter)


def _splits_at_words(config: dict) -> bool:
    def get_steps(name: str, sequence_key: str) -> list[dict]:
        return config[name].get(sequence_key, [config[name]]) if config[name] else []

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True)
        return (
            step.get("pattern") == {"Regex": _WORD_PATTERN}
            and step["behavior"] == "Removed"
        )

    def may_cross_boundary(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return is_context_sensitive or bool(
            re.search(rf"^[^<]|[\s{_MARKS.decode()}]", token["content"])
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        any(map(is_word_splitter, pre_tokenizers))
        and all(
            is_word_splitter(step) or step["type"] == "ByteLevel"
            for step in pre_tokenizers
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(
            step in _WORD_NORMALISERS for step in get_steps("normalizer", "normalizers")
        )
        and not any(map(may_cross_boundary, config["added_tokens"]))
        and not config["post_processor"]
    )
