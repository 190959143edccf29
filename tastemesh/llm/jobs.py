"""Jobs that run the corpus operators on source tables with production settings.

Jobs that produce files write them to ``folder``, which must be new and shared by all executors.
If it is omitted, files go to scratch space and are kept until the application ends.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm import (
    credentials,
    personal_data,
    toxicity,
    vector_search,
    web_archives,
)
from tastemesh.llm.corpus import is_held_out, read_corpus
from tastemesh.llm.decontamination import find_contamination
from tastemesh.llm.language_model import score_texts, train_language_model
from tastemesh.llm.near_duplicates import find_near_duplicates
from tastemesh.llm.packing import pack_documents
from tastemesh.llm.text_spans import summarise_spans
from tastemesh.llm.token_files import read_token_files, write_token_files
from tastemesh.llm.tokenizing import resolve_tokenizer_path
from tastemesh.sources.scratch import scratch_path

STORAGE_TOKENIZER = "word_bpe_49k.json"
STORAGE_END_ID = 2
TRAINING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_END_ID = 0

TOXICITY_FOLDS, LANGUAGE_FOLDS = 3, 5


def stored_token_ids(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write documents to range-coded token files and read back a summary of each document."""
    folder = folder or scratch_path(spark)
    tokenizer_path = resolve_tokenizer_path(STORAGE_TOKENIZER, tokenizers)
    write_token_files(
        read_corpus(spark, source, "documents"), folder, tokenizer_path, STORAGE_END_ID
    )
    return read_token_files(spark, folder, with_ids=False)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity. A third of the labels are ``held_out`` from training."""
    docs, labels = (
        read_corpus(spark, source, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(TOXICITY_FOLDS)
    model = toxicity.train_toxicity_model(docs, labels.where(~held_out))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Bin-pack all document chunks into 2,048-token sequences, aiming for the fewest sequences."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizers)
    return pack_documents(
        read_corpus(spark, source, "documents"), tokenizer_path, TRAINING_END_ID
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Count and list the secrets and linked credential parts in each document."""
    spans_df = credentials.find_credentials(read_corpus(spark, source, "documents"))
    return spans_df.select(
        "doc_id", *summarise_spans(F.col("spans"), credentials.BASE_KINDS)
    )


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Count and list the personal data (PII) in each document."""
    spans_df = personal_data.find_personal_data(read_corpus(spark, source, "documents"))
    return spans_df.select(
        "doc_id", *summarise_spans(F.col("spans"), personal_data.BASE_KINDS)
    )


def near_duplicate_groups(
    spark: SparkSession, source: str, shingle_words: int = 2
) -> DataFrame:
    """Group documents whose word shingles (bigrams by default) have Jaccard similarity >= 0.8."""
    return find_near_duplicates(read_corpus(spark, source, "documents"), shingle_words)


def language_model_scores(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Score every document with a trigram model. A fifth of them are ``held_out`` from training."""
    docs = read_corpus(spark, source, "documents")
    held_out = is_held_out(LANGUAGE_FOLDS)
    model = train_language_model(docs.where(~held_out), folder or scratch_path(spark))
    train_tokens = F.lit(model.vocabulary.tokens).cast("bigint")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens.alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Archive pages in ZIP packages, read each back by byte range and return its metadata."""
    folder = folder or scratch_path(spark)
    web_archives.write_packages(read_corpus(spark, source, "pages"), folder)
    index = web_archives.read_index(web_archives.read_package_manifest(spark, folder))
    records = web_archives.resolve_revisits(
        web_archives.read_records(index, with_payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    query_every: int = 100,
    k: int = 10,
) -> DataFrame:
    """Index all embeddings and find the exact top ``k`` for ids divisible by ``query_every``."""
    folder = folder or scratch_path(spark)
    vectors = vector_search.quantize_embeddings(
        read_corpus(spark, source, "embeddings")
    )
    vector_search.write_approximations(vectors, folder)
    queries = vectors.where(F.col("vec_id") % query_every == 0)
    return vector_search.search_approximations(queries, folder, k)


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matched item ids."""
    docs, benchmark = (
        read_corpus(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "longest_match_start",
    )
