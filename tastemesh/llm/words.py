"""Vectorized tokenization of text batches, without creating a Python object per token."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tastemesh.llm.numbering import sizes_to_offsets

# Separator byte sets: ASCII whitespace, and all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """Flattened token IDs of a batch. Text ``i`` maps to ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def tokenize_texts(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ``separators``, which must include the space."""
    padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    data, offsets = to_utf8_buffer(padded)
    raw = data.tobytes()
    is_word_byte = bytes(code not in separators for code in range(256))
    edges = np.flatnonzero(
        np.diff(np.frombuffer(raw.translate(is_word_byte), bool), prepend=False)
    )
    starts, ends = edges[::2], edges[1::2]
    words = from_utf8_buffer(
        raw.translate(_LOWERCASE_TABLE, separators), sizes_to_offsets(ends - starts)
    )
    return encode_words(words, np.searchsorted(starts, offsets))


def encode_words(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    """Dictionary-encode words as indices into a per-batch vocabulary."""
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
    )


def lookup_vocab_ids(
    words: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.intp)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each word, deterministic across tasks."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64).view(
        np.int64
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous UTF-8 buffer, along with their byte offsets."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, binary_texts.offset * 8
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a UTF-8 buffer and its ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
