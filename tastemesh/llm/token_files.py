"""Read and write token ids as compressed binary files, ordered by document id.

A folder holds ``files/*.tokens`` and a Parquet ``manifest`` with one row per block. A file is a
sequence of blocks, each containing whole documents and decodable independently::

    "TMT1" | documents u32 | body bytes u64 | CRC-32 of the body u32 | CRC-32 of the ids u32
    body: doc_id i64 per document | token count u32 per document | the range-coded ids

Readers only open files in the manifest, so output of failed or duplicate task attempts is ignored.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm.corpus import (
    Batches,
    Columns,
    select_texts_with_id,
    map_batches,
    rebatch_by_text_size,
)
from tastemesh.llm.files import (
    create_file,
    resolve_empty_folder,
    open_file,
    resolve_shared_folder,
    unique_file_name,
)
from tastemesh.llm.numbering import sizes_to_offsets
from tastemesh.llm.range_coder import decode, encode
from tastemesh.llm.tokenizing import TokenIds, token_id_schema, broadcast_encoder
from tastemesh.operators.ordering import running_sum
from tastemesh.operators.tiles import choose_num_partitions
from tastemesh.sources.scratch import materialize

BLOCK_BYTES = 8 << 20

_MAGIC = b"TMT1"
_HEADER_FORMAT = "<4sIQII"
_BLOCKS_SCHEMA = "part int, file string, position bigint, size bigint, first_doc_id bigint, tokens bigint"
_BLOCKS_PER_TASK = 16


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum validation."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Encode each text with the tokenizer at ``tokenizer_path``, append ``end_id`` and write it.

    A block covers about ``block_bytes`` of text, or more to avoid splitting a long document. Null
    or empty text is encoded as just ``end_id``. Rows with a null id are skipped. Rows with
    duplicate ids are all written, ordered by text. Other columns are ignored. Empty input produces
    no token files.
    """
    folder = resolve_empty_folder(docs.sparkSession, folder)
    tokenize = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        block_batches = rebatch_by_text_size(batches, block_bytes)
        if (first_batch := next(block_batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = unique_file_name("files", "tokens")
        manifest_rows = []
        with create_file(f"{folder}/{file_name}") as stream:
            for batch in chain([first_batch], block_batches):
                doc_ids, tokens = batch["doc_id"].to_numpy(), tokenize(batch["text"])
                block = pack_block(doc_ids, tokens)
                manifest_rows.append(
                    (
                        partition_id,
                        file_name,
                        stream.tell(),
                        len(block),
                        doc_ids[0],
                        len(tokens.ids),
                    )
                )
                stream.write(block)
        yield list(zip(*manifest_rows))

    partitioned_df = select_texts_with_id(docs).repartitionByRange("doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    blocks_df = materialize(map_batches(sorted_df, write_partition, _BLOCKS_SCHEMA))
    cumulative_df = running_sum(
        blocks_df, [], ["part", "position"], F.col("tokens"), "start"
    )
    cumulative_df.withColumn("start", F.col("start") - F.col("tokens")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify all blocks in parallel across the cluster.

    Returns one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens``,
    ``ids_crc32`` and, if ``with_ids`` is true, ``ids``. A corrupt block fails the read.
    """
    folder = resolve_shared_folder(spark, folder)

    def read_blocks(batches: Batches) -> Iterator[Columns]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{block['file']}") as source:
                doc_ids, tokens = unpack_block(
                    source.read_at(block["size"], block["position"])
                )
            starts = block["start"] + tokens.bounds[:-1]
            yield doc_ids, starts, np.diff(tokens.bounds), *tokens.columns(with_ids)

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    num_partitions = choose_num_partitions(
        spark, manifest_df.count(), _BLOCKS_PER_TASK, fewest_rows=1
    )
    schema = (
        f"doc_id bigint, start bigint, n_tokens bigint, {token_id_schema(with_ids)}"
    )
    return map_batches(manifest_df.repartition(num_partitions), read_blocks, schema)


def pack_block(doc_ids: np.ndarray, tokens: TokenIds) -> bytes:
    """Serialise document ids and their tokens into a checksummed block."""
    token_counts = np.diff(tokens.bounds)
    body = b"".join(
        [doc_ids.astype("<i8"), token_counts.astype("<u4"), encode(tokens.ids)]
    )
    checksums = zlib.crc32(body), zlib.crc32(tokens.ids.astype("<u4", copy=False))
    return (
        struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_ids), len(body), *checksums) + body
    )


def unpack_block(block: bytes) -> tuple[np.ndarray, TokenIds]:
    """Deserialise a block into document ids and tokens, verifying its checksums."""
    body = block[struct.calcsize(_HEADER_FORMAT) :]
    if not body or not block.startswith(_MAGIC):
        raise CorruptBlockError("not a block of token ids")
    _, num_docs, body_size, body_checksum, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    if (len(body), zlib.crc32(body)) != (body_size, body_checksum):
        raise CorruptBlockError("the stored bytes do not match their checksum")
    doc_ids = np.frombuffer(body, "<i8", num_docs)
    token_counts = np.frombuffer(body, "<u4", num_docs, doc_ids.nbytes)
    ids = decode(body[doc_ids.nbytes + token_counts.nbytes :])
    if zlib.crc32(ids.astype("<u4", copy=False)) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return doc_ids, TokenIds(ids, sizes_to_offsets(token_counts))
