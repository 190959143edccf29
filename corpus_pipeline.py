"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, near duplicates and benchmark-contaminated documents, in that order,
then masks PII and packs the result. Each stage reads the previous stage's materialized output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm.corpus import is_held_out, read_corpus
from tastemesh.llm.decontamination import remove_contaminated
from tastemesh.llm.jobs import TOXICITY_FOLDS, TRAINING_END_ID, TRAINING_TOKENIZER
from tastemesh.llm.near_duplicates import remove_near_duplicates
from tastemesh.llm.packing import pack_documents
from tastemesh.llm.personal_data import mask_personal_data
from tastemesh.llm.tokenizing import resolve_tokenizer_path
from tastemesh.llm.toxicity import remove_toxic, train_toxicity_model
from tastemesh.sources.scratch import IterationScratch, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the training fold of ``labels`` and drop the documents it flags."""
    train_labels = read_corpus(spark, sf_dir, "labels").where(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return remove_toxic(docs, train_toxicity_model(docs, train_labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` items."""
    return remove_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` from the masked text."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2,048 tokens."""
    return pack_documents(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), TRAINING_END_ID
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    scratch = IterationScratch(spark)
    for _, stage in STAGES:
        with scratch.next():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
