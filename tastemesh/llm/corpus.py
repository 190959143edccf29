"""Corpus table schemas and helpers for processing text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemesh.kernels.arrays import chunks
from tastemesh.sources.tables import read_declared

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Target amount of text per batch. A single text larger than this is never split.
BATCH_BYTES = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def read_corpus(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read the declared columns of a corpus table."""
    return read_declared(spark, source, table_name, SCHEMAS[table_name])


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of ``num_folds`` held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 1


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit("")).alias(column)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty())


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null ``doc_id``."""
    return select_texts(docs).where(F.isnotnull("doc_id"))


def coalesce_batches(batches: Batches, target_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach at least 90% of ``target_bytes``."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(buffered.nbytes for buffered in pending) >= 0.9 * target_bytes:
            combined, pending = pa.concat_batches(pending), []
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_text_size(batches: Batches, target_bytes: int = BATCH_BYTES) -> Batches:
    """Regroup rows into batches with about ``target_bytes`` of ``text``."""
    for batch in coalesce_batches(batches, target_bytes):
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        chunk_bytes = sizes.sum() // max(1, round(sizes.sum() / target_bytes)) + 1
        for rows in chunks(np.arange(len(batch)), sizes, chunk_bytes):
            yield batch.slice(rows[0], len(rows))


def map_batches(
    df: DataFrame, partition_fn: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def build_record_batches(batches: Batches) -> Batches:
        for columns in partition_fn(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return _map_in_arrow_low_memory(df, build_record_batches, spark_schema)


def map_texts(
    docs: DataFrame,
    text_fn: Callable[[pa.Array], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each row of ``docs`` to its ``doc_id`` and the columns ``text_fn`` computes for it."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, batch_bytes):
            yield batch["doc_id"], *text_fn(batch["text"])

    return map_batches(
        select_texts(docs), process_partition, f"doc_id bigint, {schema}"
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep rows whose text satisfies ``predicate``. Preserves all columns and does not shuffle."""
    renamed_df = docs.toDF(*(f"column{index}" for index in range(len(docs.columns))))
    text = text_or_empty(renamed_df.columns[docs.columns.index("text")]).alias("text")

    def filter_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            yield batch.drop_columns("text").filter(predicate(batch["text"]))

    return _map_in_arrow_low_memory(
        renamed_df.select("*", text), filter_partition, renamed_df.schema
    ).toDF(*docs.columns)


def _map_in_arrow_low_memory(
    df: DataFrame, partition_fn: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` while limiting the memory retained by executors and Python workers.

    Sets a small Arrow batch size for the rest of the session unless one is already configured.
    Large batches are allocated off-heap by many threads, each of which retains that memory.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES)))

    def run_with_system_pool(batches: Batches) -> Batches:
        # Share one allocator so that Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from partition_fn(batches)
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(run_with_system_pool, schema)
