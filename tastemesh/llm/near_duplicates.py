"""Cluster near-duplicate documents using bottom-k MinHash sketches.

1. Sketch each text as its ``k`` smallest shingle hashes under a single hash function. Documents
   with identical shingle sets are deduplicated, keeping the lowest id as their representative.
2. Build an inverted index on the retained hashes to find overlapping sketches.
3. Form candidate clusters using the similarity estimated from the sketch of each pair's union.
4. Verify links within each cluster using the exact Jaccard similarity of the full shingle sets.

The estimate may be up to five standard errors below the threshold, so with 64 hashes a pair exactly
at the threshold has a false negative rate of about two in a million, and more similar pairs a far
lower one. No step materializes all pairs of a posting list or cluster, and only the texts of
candidate cluster members are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.corpus import (
    Batches,
    Columns,
    select_texts_with_id,
    map_batches,
    rebatch_by_text_size,
)
from tastemesh.llm.linking import find_spanning_links
from tastemesh.llm.shingles import estimate_test, jaccard_test, sketch_texts
from tastemesh.operators.groups import min_reachable_ids
from tastemesh.operators.joins import broadcast_if_small
from tastemesh.sources.scratch import IterationScratch, materialize

SKETCH_SIZE = 64

# Tile capacity in documents and in total shingles, whichever limit is reached first.
TILE_DOCUMENTS = 512
TILE_SHINGLES = 500_000

_MARGIN_STANDARD_ERRORS = 5
_SKETCHES_SCHEMA = "doc_id bigint, version bigint, n_shingles bigint, digest binary, sketch array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    sketch_size: int = SKETCH_SIZE,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected component)
    and ``kept`` (whether the document has that id). Texts that are null or contain no words are
    never linked. Rows with a null id are skipped, and rows with the same id are deduplicated to the
    text with the lowest hash. Other columns are ignored. Empty input produces empty output.
    """

    def compute_sketches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            sketch_columns = sketch_texts(batch["text"], shingle_words, sketch_size)
            yield batch["doc_id"], batch["version"], *sketch_columns

    texts = select_texts_with_id(docs).withColumn("version", F.xxhash64("text"))
    scratch = IterationScratch(docs.sparkSession)
    with scratch.next():
        all_sketches = materialize(
            map_batches(texts, compute_sketches, _SKETCHES_SCHEMA)
        )
    with scratch.next():
        unique_docs = materialize(
            _min_row_per_key(all_sketches, "doc_id", "version", "n_shingles", "digest")
        )
        non_empty_docs = unique_docs.where(F.col("n_shingles") > 0)
        representatives = materialize(
            _min_row_per_key(
                non_empty_docs, "digest", "doc_id", "version", "n_shingles"
            )
        )
        sketches = materialize(
            _select_payloads(all_sketches, representatives, "sketch")
        )

    clusters = _find_candidate_clusters(
        sketches, sketch_size, min_percent / 100, tile_documents
    )
    load = F.greatest(F.col("n_shingles") / TILE_SHINGLES, F.lit(1 / tile_documents))
    members = materialize(
        clusters.join(representatives, "doc_id").withColumn("load", load)
    )
    links = find_spanning_links(
        members.select("group", "doc_id", "load"),
        materialize(
            _select_payloads(
                texts, broadcast_if_small(members.select("doc_id", "version")), "text"
            )
        ),
        partial(jaccard_test, width=shingle_words, percent=min_percent),
    )

    representative_ids = representatives.select("digest", F.col("doc_id").alias("high"))
    roots = materialize(
        representative_ids.join(
            min_reachable_ids(links, "doc_id", "label"), "high", "left"
        )
    )
    component_id = F.coalesce("low", "high", "doc_id")
    is_canonical = component_id == F.col("doc_id")
    return unique_docs.join(roots, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Drop rows whose id ``find_near_duplicates`` marks as a duplicate, preserving all columns."""
    duplicates = find_near_duplicates(docs, shingle_words, min_percent).where(
        ~F.col("kept")
    )
    duplicate_ids = broadcast_if_small(duplicates.select("doc_id"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_candidate_clusters(
    sketches: DataFrame, k: int, threshold: float, tile_documents: int
) -> DataFrame:
    """Assign a ``group`` id to documents connected by high estimated similarity, omitting singletons."""
    floor = threshold - _MARGIN_STANDARD_ERRORS * math.sqrt(
        threshold * (1 - threshold) / k
    )
    postings = _build_inverted_index(sketches, floor).withColumn(
        "load", F.lit(1 / tile_documents)
    )
    # Single precision halves the size while preserving the order and 24 leading bits of each hash.
    compact_sketches = sketches.withColumn(
        "payload", F.col("payload").cast("array<float>")
    )
    candidate_links = find_spanning_links(
        materialize(postings),
        compact_sketches,
        partial(estimate_test, k=k, floor=floor),
    )
    components = min_reachable_ids(candidate_links, "doc_id", "label")
    member = F.explode(F.array("high", "low"))
    return components.select(
        F.col("low").alias("group"), member.alias("doc_id")
    ).distinct()


def _build_inverted_index(sketches: DataFrame, floor: float) -> DataFrame:
    """Build posting lists of documents to compare, keyed by sketch hash as ``group``.

    Uses prefix filtering: sketches that must share ``n`` hashes to match also share one outside the
    ``n - 1`` most frequent of either. Common phrases and boilerplate can therefore be left out of
    the index without missing any pair.
    """
    min_overlap = (
        F.greatest(F.ceil(F.size("payload") * floor), F.lit(1))
        .cast("int")
        .alias("needed")
    )
    postings = sketches.select(
        "doc_id", min_overlap, F.explode("payload").alias("group")
    )
    shared_hashes = materialize(
        postings.groupBy("group").count().where(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "group")))["group"]
    prefix = F.slice(
        "values", 1, F.greatest(F.size("values") - F.col("needed") + 1, F.lit(0))
    )
    return (
        postings.join(shared_hashes, "group")
        .groupBy("doc_id", "needed")
        .agg(rarest_first.alias("values"))
        .select(F.explode(prefix).alias("group"), "doc_id")
    )


def _min_row_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    return (
        df.groupBy(key).agg(F.min(F.struct(*columns)).alias("row")).select(key, "row.*")
    )


def _select_payloads(
    df: DataFrame, selected_versions: DataFrame, column: str
) -> DataFrame:
    """Return ``column`` as ``payload``, with one row per selected document version."""
    matched = df.join(selected_versions, ["doc_id", "version"], "left_semi")
    deduplicated = matched.groupBy("doc_id", "version").agg(
        F.first(column).alias("payload")
    )
    return deduplicated.drop("version")
