"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task builds a suffix array over a shard of whole documents and searches it for every suffix
of every benchmark item. The corpus is read once and never shuffled. The benchmark is materialized
to the shared folder and streamed in blocks for each shard, so it can be any size.

Words are runs of letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.kernels.arrays import spans
from tastemesh.llm.corpus import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_texts,
    filter_texts,
    select_texts_with_id,
    map_batches,
    rebatch_by_text_size,
    text_or_empty,
)
from tastemesh.llm.files import open_file
from tastemesh.llm.numbering import distinct_pairs, offsets_to_run_ids
from tastemesh.llm.suffix_arrays import (
    SuffixMatches,
    match_suffixes,
    build_suffix_array,
)
from tastemesh.llm.words import NON_ALPHANUMERIC, lookup_vocab_ids, tokenize_texts
from tastemesh.sources.scratch import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least one in this many words is covered by a match.
WORDS_PER_HIT = 20

_OVERLAPS_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<bigint>, longest_match bigint,"
    " longest_match_start bigint, contaminated boolean"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Measure each document's overlap with the ``text`` of benchmark items.

    A match must span at least ``window`` words or an entire shorter item. Returns ``doc_id``,
    ``n_words``, ``n_hit`` (words covered by matches), sorted ``item_ids``, the length and word
    offset of the longest match (earliest on ties, null offset if none) and ``contaminated``.

    Null text is treated as empty. Rows are evaluated independently, even with null or duplicate
    ids. Items with a null id or no words match nothing, and duplicate items count once. Other
    columns are ignored. An empty corpus gives no rows, and an empty benchmark gives no hits.
    """
    files = _materialize_benchmark(benchmark)
    return map_texts(
        docs,
        lambda texts: _Shard(texts).overlaps(files, window),
        _OVERLAPS_SCHEMA,
        shard_bytes,
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    files = _materialize_benchmark(benchmark)
    return filter_texts(
        docs, lambda texts: ~_Shard(texts).overlaps(files, window).contaminated
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 1,
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """For each suffix of each item, find its longest prefix that occurs verbatim in the corpus.

    Returns ``item_id``, the suffix's word offset ``item_start``, the ``length`` in words, and the
    ``doc_id`` and ``doc_start`` of the first occurrence. Matches shorter than ``min_words`` and
    documents with a null id are excluded.
    """
    files = _materialize_benchmark(benchmark)

    def search_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, shard_bytes):
            sorted_batch = batch.sort_by("doc_id")
            for *match, row, doc_start in _Shard(sorted_batch["text"]).longest(
                files, min_words
            ):
                yield *match, sorted_batch["doc_id"].take(row), doc_start

    schema = "item_id bigint, item_start bigint, length bigint, doc_id bigint, doc_start bigint"
    location_cols = ("doc_id", "doc_start")
    best_match = F.min_by(
        F.struct("length", *location_cols), F.struct(-F.col("length"), *location_cols)
    )
    return (
        map_batches(select_texts_with_id(docs), search_partition, schema)
        .groupBy("item_id", "item_start")
        .agg(best_match.alias("best"))
        .select("item_id", "item_start", "best.*")
    )


def _materialize_benchmark(benchmark: DataFrame) -> list[str]:
    items_df = benchmark.select(F.col("item_id").cast("bigint"), text_or_empty())
    return list(
        map(unquote, materialize(items_df.where(F.isnotnull("item_id"))).inputFiles())
    )


class _Overlaps(NamedTuple):
    n_words: np.ndarray
    n_hit: np.ndarray
    item_ids: pa.Array
    longest_match: np.ndarray
    longest_match_start: pa.Array
    contaminated: np.ndarray


class _BenchmarkBlock(NamedTuple):
    """Suffix matches for a block of items, with each position's item id, offset and item length."""

    item_id: np.ndarray
    item_start: np.ndarray
    item_words: np.ndarray
    matches: Iterator[SuffixMatches]


class _Shard:
    """Documents concatenated into one sequence of word ids, each ending in a unique sentinel."""

    def __init__(self, texts: pa.Array):
        self.vocabulary, ids, bounds = tokenize_texts(texts, NON_ALPHANUMERIC)
        self.symbols = np.insert(
            ids, bounds[1:], len(self.vocabulary) + np.arange(len(texts))
        )
        self.bounds = bounds + np.arange(len(bounds))
        self.rows = offsets_to_run_ids(self.bounds)
        self.order = build_suffix_array(self.symbols)

    def search(self, files: list[str]) -> Iterator[_BenchmarkBlock]:
        for file in files:
            with open_file(file) as source:
                for items in rebatch_by_text_size(
                    pq.ParquetFile(source).iter_batches(4096)
                ):
                    vocabulary, ids, bounds = tokenize_texts(
                        items["text"], NON_ALPHANUMERIC
                    )
                    query = np.insert(
                        lookup_vocab_ids(vocabulary, self.vocabulary)[ids],
                        bounds[1:],
                        -1,
                    )
                    item_index = offsets_to_run_ids(bounds + np.arange(len(bounds)))
                    yield _BenchmarkBlock(
                        items["item_id"].to_numpy()[item_index],
                        np.arange(len(query)) - item_index - bounds[item_index],
                        np.diff(bounds)[item_index],
                        match_suffixes(self.symbols, self.order, query),
                    )

    def longest(self, files: list[str], min_words: int) -> Iterator[Columns]:
        for block in self.search(files):
            lengths = np.zeros(len(block.item_id), int)
            ranges = np.zeros((len(lengths), 2), int)
            for length, starts, low, high in block.matches:
                lengths[starts], ranges[starts] = length, np.column_stack([low, high])
            matched = np.flatnonzero(lengths >= max(min_words, 1))
            first_positions = np.array(
                [self.order[low:high].min() for low, high in ranges[matched]], int
            )
            row = self.rows[first_positions]
            suffixes = block.item_id[matched], block.item_start[matched]
            yield *suffixes, lengths[matched], row, first_positions - self.bounds[row]

    def overlaps(self, files: list[str], window: int) -> _Overlaps:
        lengths, item_ids = self._locate(files, window)
        positions = np.arange(len(lengths))
        doc_offsets = self.bounds[:-1]
        is_hit = np.maximum.accumulate(positions + lengths) > positions
        n_words = np.diff(self.bounds) - 1
        n_hit = np.add.reduceat(is_hit, doc_offsets, dtype=int)
        max_lengths = np.maximum.reduceat(lengths, doc_offsets)
        longest_starts = np.where(
            lengths == max_lengths[self.rows], positions, len(positions)
        )
        start = pa.array(
            np.minimum.reduceat(longest_starts, doc_offsets) - doc_offsets,
            mask=max_lengths == 0,
        )
        contaminated = (n_hit > 0) & (WORDS_PER_HIT * n_hit >= n_words)
        return _Overlaps(n_words, n_hit, item_ids, max_lengths, start, contaminated)

    def _locate(self, files: list[str], window: int) -> tuple[np.ndarray, pa.Array]:
        """Return the longest qualifying match length per position and the item ids per document."""
        lengths = np.zeros(len(self.symbols), int)
        rows = [np.zeros(0, int)]
        items = [np.zeros(0, int)]
        for block in self.search(files):
            min_lengths = np.minimum(block.item_words, window)
            for length, starts, low, high in block.matches:
                is_long_enough = min_lengths[starts] <= length
                lows, sizes = distinct_pairs(
                    low[is_long_enough], (high - low)[is_long_enough]
                )
                positions = self.order[spans(lows, sizes)]
                lengths[positions] = np.maximum(lengths[positions], length)

                is_window = min_lengths[starts] == length
                windows = np.column_stack([block.item_id[starts], low, high])[is_window]
                for item_id, ranges in _group_by_first_column(
                    np.unique(windows, axis=0)
                ):
                    positions = self.order[
                        spans(ranges[:, 0], ranges[:, 1] - ranges[:, 0])
                    ]
                    rows.append(np.unique(self.rows[positions]))
                    items.append(np.full(len(rows[-1]), item_id))
        row, item_id = np.unique([np.concatenate(rows), np.concatenate(items)], axis=1)
        offsets = np.searchsorted(row, np.arange(len(self.bounds)))
        return lengths, pa.ListArray.from_arrays(offsets, item_id)


def _group_by_first_column(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    keys, starts = np.unique(rows[:, 0], return_index=True)
    return zip(keys, np.split(rows[:, 1:], starts[1:]))
