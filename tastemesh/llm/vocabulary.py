"""Corpus vocabulary with token counts and dense ids, stored in memory-mapped partitions.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
Each token is keyed by a 64-bit hash of its string; the end-of-text token is the empty string.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.corpus import Batches, Columns, map_batches, rebatch_by_text_size
from tastemesh.llm.files import Arrays, load_arrays, save_arrays
from tastemesh.llm.numbering import is_run_start
from tastemesh.llm.words import WHITE_SPACE, hash_words, tokenize_texts
from tastemesh.operators.tiles import apply_to_tiles
from tastemesh.sources.scratch import materialize, materialize_and_measure

WORDS_PER_PART = 1 << 20

# Each distinct word is hashed and looked up once per batch, so large batches are more efficient.
TOKEN_BATCH_BYTES = 4 << 20

UNKNOWN_ID = 0


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. ``places`` indexes ``hashes``, whose last entry is end-of-text."""

    hashes: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


def split_tokens(texts: pa.Array) -> Tokens:
    """Tokenize texts into one flat sequence, with an end-of-text token after each text."""
    words, word_indices, offsets = tokenize_texts(texts, WHITE_SPACE)
    hashes = hash_words(pa.concat_arrays([words, pa.array([""])]))
    token_indices = np.insert(word_indices, offsets[1:], len(words))
    return Tokens(hashes, token_indices, offsets + np.arange(len(offsets)))


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of ``size`` distinct tokens with ``tokens`` total occurrences.

    Ids start at 1, and frequent tokens have low ids.
    """

    folder: str
    parts: int
    size: int
    tokens: int

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id of each token hash, or ``UNKNOWN_ID`` if it is out of vocabulary."""
        ids = np.full(len(hashes), UNKNOWN_ID)
        order = np.argsort(hashes)
        for part, indices in self._by_part(hashes[order] % self.parts):
            rows = order[indices]
            pos = part["hashes"].searchsorted(hashes[rows])
            rows = rows[pos < len(part["ids"])]
            pos = pos[pos < len(part["ids"])]
            ids[rows] = np.where(
                part["hashes"][pos] == hashes[rows], part["ids"][pos], UNKNOWN_ID
            )
        return ids

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the corpus frequency of each token id."""
        counts = np.zeros(len(ids), np.int64)
        known_rows = np.flatnonzero(ids != UNKNOWN_ID)
        ranks, part_ids = np.divmod(ids[known_rows] - 1, self.parts)
        for part, indices in self._by_part(part_ids):
            counts[known_rows[indices]] = part["counts"][ranks[indices]]
        return counts

    def log_shares(self, counts: np.ndarray) -> np.ndarray:
        """Return log10 unigram probabilities with add-0.5 smoothing, unknown token included."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.size + 1)))

    def _by_part(self, part_ids: np.ndarray) -> Iterator[tuple[Arrays, np.ndarray]]:
        order = np.argsort(
            part_ids.astype(np.min_scalar_type(self.parts)), kind="stable"
        )
        for indices in np.split(order, np.flatnonzero(is_run_start(part_ids[order])))[
            1:
        ]:
            yield load_arrays(f"{self.folder}/{part_ids[indices[0]]}.arrow"), indices


def build_vocabulary(texts: DataFrame, folder: str, words_per_part: int) -> Vocabulary:
    """Count the tokens in the ``text`` column and write the vocabulary, one partition per task."""

    def count_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, TOKEN_BATCH_BYTES):
            hashes, token_indices, _ = split_tokens(batch["text"])
            yield hashes, np.bincount(token_indices)

    partial_counts = map_batches(texts, count_tokens, "key bigint, count bigint")
    counts, metrics = materialize_and_measure(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")),
        size=F.count("*"),
        tokens=F.sum("count"),
    )
    num_parts = max(1, -(-metrics["size"] // words_per_part))

    def write_partition(words: pa.Table, part_key: pa.Table) -> pa.Table:
        part_id = part_key["key"][0].as_py()
        sorted_words = words.sort_by("key")
        freqs = sorted_words["count"].to_numpy()
        freq_order = np.argsort(-freqs, kind="stable")
        ids = 1 + np.argsort(freq_order) * num_parts + part_id
        arrays = {
            "hashes": sorted_words["key"].to_numpy(),
            "ids": ids,
            "counts": freqs[freq_order],
        }
        save_arrays(f"{folder}/{part_id}.arrow", arrays)
        return part_key.select(["key"])

    part_keys = texts.sparkSession.range(num_parts).toDF("key")
    part_expr = F.pmod("key", F.lit(num_parts))
    materialize(
        apply_to_tiles(
            counts, part_keys, part_expr, num_parts, write_partition, "key bigint"
        )
    )
    return Vocabulary(folder, num_parts, metrics["size"], metrics["tokens"] or 0)
