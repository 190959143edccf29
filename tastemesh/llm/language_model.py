"""Train a trigram language model on a full corpus and use it to score texts.

No n-grams are pruned. The trie is sharded by the previous word, so scoring a token needs only one
shard. To limit skew and keep each shard small enough for one task, the contexts of a frequent word
are split into classes by the word preceding it. Its bigrams are aggregated across all classes and
stored in partitions that those shards memory-map, so the model does not depend on the sharding.
Tokens are shuffled to their shard in compressed blocks; the shards themselves are never shuffled.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm.corpus import (
    Batches,
    Columns,
    select_texts_with_id,
    map_batches,
    rebatch_by_text_size,
    select_texts,
)
from tastemesh.llm.files import (
    create_file,
    load_arrays,
    resolve_empty_folder,
    open_file,
    save_arrays,
    resolve_shared_folder,
)
from tastemesh.llm.ngram_trie import (
    CLASS_BITS,
    MAX_CLASSES,
    Trigrams,
    bigram_log_probabilities,
    build_bigram_part,
    build_trie,
    is_class_root,
    log_probabilities,
)
from tastemesh.llm.numbering import (
    hash_partition,
    distinct,
    factorize_sorted,
    offsets_to_run_ids,
    sum_by_key,
)
from tastemesh.llm.parcels import (
    PARCELS,
    ShuffleRouter,
    rebalance_by_route,
    unpack_by_route,
)
from tastemesh.llm.vocabulary import (
    TOKEN_BATCH_BYTES,
    WORDS_PER_PART,
    Vocabulary,
    build_vocabulary,
    split_tokens,
)
from tastemesh.operators.tiles import MAX_TASKS
from tastemesh.sources.scratch import materialize, scratch_scope

SHARD_TOKENS = 1 << 19

_CLASSES_PER_SHARD = 4

_BIGRAMS_SCHEMA = "previous bigint, part bigint, word bigint, continuations bigint"

# Metrics are summed as integer multiples of these units, so totals do not depend on summation order.
_FIXED_POINT_UNITS = {
    "n_tokens": 1,
    "n_known": 1,
    "base_score": -(2.0**-30),
    "score": -(2.0**-12),
}


@dataclass(frozen=True)
class LanguageModel:
    """File locations and sharding metadata of a model. Only this handle is serialized to tasks."""

    folder: str
    shard_tokens: int
    vocabulary: Vocabulary

    @property
    def shards(self) -> int:
        return self.vocabulary.tokens // self.shard_tokens + 1

    def shard_file(self, shard: int) -> str:
        return f"{self.folder}/trie/{shard}.arrow"

    def bigram_file(self, prev_word: int, part: int) -> str:
        return f"{self.folder}/bigrams/{prev_word}-{part}.arrow"

    def bigram_parts(self, prev_word: int) -> np.ndarray:
        """Return a split word's bigram partition ids, sized for its maximum number of successors."""
        count = self.vocabulary.counts_of(np.array([prev_word]))[0]
        return np.arange(min(count, self.vocabulary.size) // self.shard_tokens + 1)

    def unigram_logs(self, ids: np.ndarray) -> np.ndarray:
        return self.vocabulary.log_shares(self.vocabulary.counts_of(ids))

    def backoff_logs(self, trigrams: Trigrams) -> np.ndarray:
        """Return backoff log probabilities: the bigram after a split word, otherwise the unigram."""
        log_probs = self.unigram_logs(trigrams.word)
        for prev_word, indices in _group_by_split_word(trigrams.root):
            files = (
                self.bigram_file(prev_word, part)
                for part in self.bigram_parts(prev_word)
            )
            parts, (words, inverse) = [*map(load_arrays, files)], factorize_sorted(
                trigrams.word[indices]
            )
            log_probs[indices] = bigram_log_probabilities(
                parts, words, self.unigram_logs(words)
            )[inverse]
        return log_probs

    def trigrams(self, texts: pa.Array) -> tuple[Trigrams, np.ndarray, np.ndarray]:
        """Return each token's trigram and corpus count, plus the text offsets.

        The initial context of each text is two end tokens.
        """
        hashes, inverse, offsets = split_tokens(texts)
        ids = self.vocabulary.ids_of(hashes)
        counts = self.vocabulary.counts_of(ids)
        num_classes = np.minimum(
            counts * _CLASSES_PER_SHARD // self.shard_tokens + 1, MAX_CLASSES
        )
        prev_idx = np.roll(inverse, 1)
        older_ids = ids[np.roll(inverse, 2)]
        older_ids[offsets[:-1]] = ids[-1]
        roots = (ids << CLASS_BITS | (num_classes > 1))[
            prev_idx
        ] + older_ids % num_classes[prev_idx]
        return Trigrams(roots, older_ids, ids[inverse]), counts[inverse], offsets


def train_language_model(
    docs: DataFrame,
    folder: str,
    shard_tokens: int = SHARD_TOKENS,
    words_per_part: int = WORDS_PER_PART,
) -> LanguageModel:
    """Count all trigrams in the corpus and write the model to a folder shared by the executors.

    A null or empty text counts as one end token, and duplicate rows are each counted. Other columns
    are ignored. Empty input produces a model with an empty vocabulary.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    folder = resolve_empty_folder(spark, folder)

    def count_trigrams(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, TOKEN_BATCH_BYTES):
            trigrams, _, offsets = model.trigrams(batch["text"])
            roots, *rest = sum_by_key(list(trigrams), np.ones(offsets[-1], np.int64))
            yield router.send(hash_partition(roots, model.shards), roots, *rest)

    def emit_placeholders(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield router.send(
                batch["id"].to_numpy(), *np.zeros((4, len(batch)), np.int64)
            )

    def build_shards(batches: Batches) -> Iterator[Columns]:
        for shard, shard_chunks in groupby(unpack_by_route(batches), itemgetter(0)):
            merged = np.zeros((4, 0), np.int64)
            for _, chunk in shard_chunks:
                *keys, counts = np.hstack([merged, chunk[:, chunk[-1] > 0]])
                merged = sum_by_key(keys, counts)
            trigrams = Trigrams(*merged[:3])
            save_arrays(
                model.shard_file(shard),
                build_trie(trigrams, merged[3], model.unigram_logs),
            )
            yield from _count_partial_continuations(trigrams, model)

    with scratch_scope(spark):
        vocabulary = build_vocabulary(texts, f"{folder}/vocabulary", words_per_part)
        model = LanguageModel(folder, shard_tokens, vocabulary)
        router = ShuffleRouter(model.shards)
        # Send a zero-count placeholder to every shard so that empty shards also get a file.
        placeholders = map_batches(
            spark.range(model.shards), emit_placeholders, PARCELS
        )
        blocks = router.relay(
            map_batches(texts, count_trigrams, PARCELS).union(placeholders)
        )
        partitioned = blocks.repartitionById(
            min(model.shards, MAX_TASKS), F.col("route").cast("int")
        )
        _write_bigrams(
            map_batches(
                partitioned.sortWithinPartitions("route"), build_shards, _BIGRAMS_SCHEMA
            ),
            model,
        )
    with create_file(f"{folder}/model.json") as stream:
        stream.write(json.dumps(asdict(model)).encode())
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model fully written by ``train_language_model``, even if its folder has been moved."""
    folder = resolve_shared_folder(spark, folder)
    with open_file(f"{folder}/model.json") as source:
        metadata = json.loads(source.read())
    vocabulary = Vocabulary(
        **metadata["vocabulary"] | {"folder": f"{folder}/vocabulary"}
    )
    return LanguageModel(folder, metadata["shard_tokens"], vocabulary)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each full text as ``score``.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` and ``base_score``, the unigram log10
    probability. A null or empty text counts as one end token. Rows with a null id are skipped, and
    rows with the same id are summed. Other columns are ignored. Empty input produces empty output.
    """
    num_reducers = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Metrics that need no shard lookup go through the same shuffle on a dedicated route.
    bypass_route = model.shards
    request_router = ShuffleRouter(model.shards + 1)
    response_router = ShuffleRouter(num_reducers)

    def emit_requests(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, TOKEN_BATCH_BYTES):
            trigrams, counts, offsets = model.trigrams(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            row_idx = offsets_to_run_ids(offsets)
            yield request_router.send(
                hash_partition(trigrams.root, model.shards), doc_ids[row_idx], *trigrams
            )
            base_scores = _to_fixed_point(
                "base_score", np.bincount(row_idx, model.vocabulary.log_shares(counts))
            )
            local_metrics = (
                np.diff(offsets),
                np.bincount(row_idx, counts > 0),
                base_scores,
            )
            yield request_router.send(
                np.full_like(doc_ids, bypass_route), doc_ids, *local_metrics
            )

    def score_requests(batches: Batches) -> Iterator[Columns]:
        for route, (doc_ids, *columns) in unpack_by_route(batches):
            metrics = dict(zip(_FIXED_POINT_UNITS, columns))
            if route != bypass_route:
                trie = load_arrays(model.shard_file(route))
                trigrams = Trigrams(*columns)
                log_probs = log_probabilities(
                    trie, trigrams, model.backoff_logs(trigrams)
                )
                metrics = {"score": _to_fixed_point("score", log_probs)}
            for name, units in metrics.items():
                unique_doc_ids, sums = sum_by_key([doc_ids], units)
                metric_ids = np.full_like(sums, list(_FIXED_POINT_UNITS).index(name))
                yield response_router.send(
                    hash_partition(unique_doc_ids, num_reducers),
                    unique_doc_ids,
                    metric_ids,
                    sums,
                )

    def sum_responses(batches: Batches) -> Iterator[Columns]:
        for _, (doc_ids, metric_ids, units) in unpack_by_route(batches):
            yield sum_by_key([doc_ids, metric_ids], units)

    requests = request_router.relay(
        map_batches(select_texts_with_id(docs), emit_requests, PARCELS)
    )
    responses = response_router.relay(
        map_batches(rebalance_by_route(requests), score_requests, PARCELS)
    )
    by_document = responses.repartition("route").sortWithinPartitions("route")
    partial_sums = map_batches(
        by_document, sum_responses, "doc_id bigint, measure int, units bigint"
    )
    totals = (
        (F.sum(F.when(F.col("measure") == metric_id, F.col("units"))) * unit + 0).alias(
            name
        )
        for metric_id, (name, unit) in enumerate(_FIXED_POINT_UNITS.items())
    )
    return partial_sums.groupBy("doc_id").agg(*totals)


def _group_by_split_word(roots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each split word and the indices of its class roots. A shard has few split words."""
    split_idx = np.flatnonzero(is_class_root(roots))
    words = roots[split_idx] >> CLASS_BITS
    return ((word, split_idx[words == word]) for word in distinct(words).tolist())


def _count_partial_continuations(
    trigrams: Trigrams, model: LanguageModel
) -> Iterator[Columns]:
    """Yield partial continuation counts for split words from one shard's distinct trigrams."""
    for prev_word, indices in _group_by_split_word(trigrams.root):
        parts, (words, inverse) = model.bigram_parts(prev_word), factorize_sorted(
            trigrams.word[indices]
        )
        yield np.full_like(words, prev_word), hash_partition(
            words, len(parts)
        ), words, np.bincount(inverse)
        # Emit a zero-count placeholder for every partition so that empty ones also get a file.
        yield np.full_like(parts, prev_word), parts, *np.zeros(
            (2, len(parts)), np.int64
        )


def _write_bigrams(partial_counts: DataFrame, model: LanguageModel) -> None:
    """Sum continuation counts across classes and write the bigram partitions.

    The counts are additive because classes have disjoint contexts.
    """

    def write_partition(table: pa.Table) -> pa.Table:
        prev_word, part, words, counts = (column.to_numpy() for column in table.columns)
        arrays = build_bigram_part(words[counts > 0], counts[counts > 0])
        save_arrays(model.bigram_file(prev_word[0], part[0]), arrays)
        return table.select(["part"]).slice(0, 1)

    total = F.sum("continuations").alias("continuations")
    bigrams = partial_counts.groupBy("previous", "part", "word").agg(total)
    materialize(
        bigrams.groupBy("previous", "part").applyInArrow(write_partition, "part bigint")
    )


def _to_fixed_point(metric: str, values: np.ndarray) -> np.ndarray:
    return np.rint(values / _FIXED_POINT_UNITS[metric]).astype(np.int64)
