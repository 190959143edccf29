"""Pack documents into fixed-length training sequences with as little padding as possible."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.corpus import (
    Batches,
    Columns,
    select_texts_with_id,
    map_batches,
    rebatch_by_text_size,
)
from tastemesh.llm.numbering import sizes_to_offsets, offsets_to_run_ids
from tastemesh.llm.packing_plan import Run, plan_sequences
from tastemesh.llm.tokenizing import TokenIds, token_id_schema, broadcast_encoder
from tastemesh.operators.ordering import number_rows
from tastemesh.sources.schemas import create_small_df
from tastemesh.sources.scratch import materialize

# Each batch is matched against all cached words, so somewhat larger batches amortize that cost.
_BATCH_BYTES = 2 << 20

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    with_ids: bool = False,
) -> DataFrame:
    """Assign each document piece a ``sequence_id`` and an ``offset`` within that sequence.

    The remaining columns come from ``split_into_pieces``. A null or empty text is encoded as just
    ``end_id``. Rows with a null id are skipped, duplicate rows are each packed, and other input
    columns are ignored. Pieces of equal length are assigned slots in id order. Empty input produces
    no sequences.
    """
    pieces = split_into_pieces(docs, tokenizer, end_id, capacity, with_ids)
    return assign_sequence_slots(materialize(pieces), capacity)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces packed using ``with_ids`` into one training row per ``sequence_id``.

    Each row has the token ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.flatten(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Tokenize each text and split it into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, the 0-based ``piece`` index, its ``start`` and ``length`` in the document's
    token ids, their checksum ``ids_crc32`` and, if ``with_ids`` is set, the ``ids`` themselves.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            ids, token_offsets = encode(batch["text"])
            piece_offsets = sizes_to_offsets(-(-np.diff(token_offsets) // capacity))
            doc_idx = offsets_to_run_ids(piece_offsets)
            piece_idx = np.arange(len(doc_idx))
            ends = token_offsets[doc_idx + 1] - capacity * (
                piece_offsets[doc_idx + 1] - 1 - piece_idx
            )
            pieces = TokenIds(ids, np.append(0, ends))
            yield (
                batch["doc_id"].take(doc_idx),
                piece_idx - piece_offsets[doc_idx],
                pieces.bounds[:-1] - token_offsets[doc_idx],
                np.diff(pieces.bounds),
                *pieces.columns(with_ids),
            )

    return map_batches(
        select_texts_with_id(docs),
        tokenize_and_split,
        f"{_PIECES_SCHEMA}, {token_id_schema(with_ids)}",
    )


def assign_sequence_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Build a packing plan from the length histogram and derive each piece's slot from its rank.

    The histogram and plan sizes are bounded by the capacity, regardless of the number of pieces.
    Ranks come from one range-partitioned sort, so a skewed length is spread across many tasks.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    rank_offsets = sizes_to_offsets(histogram).tolist()
    runs = [
        run._replace(first_rank=rank_offsets[run.length] + run.first_rank + 1)
        for run in plan_sequences(histogram)
    ]
    schema = ", ".join(f"{name} bigint" for name in Run._fields)
    plan = F.broadcast(create_small_df(pieces.sparkSession, runs, schema))

    ranked, _ = number_rows(pieces, ["length", "doc_id", "piece", "ids_crc32"], "rank")
    slot = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return (
        ranked.join(plan, "length")
        .where((slot >= 0) & (slot < F.col("sequences") * per_sequence))
        .select(
            *pieces.columns,
            (
                F.col("first_sequence") + F.call_function("div", slot, per_sequence)
            ).alias("sequence_id"),
            (F.col("offset") + slot % per_sequence * F.col("length")).alias("offset"),
        )
    )
