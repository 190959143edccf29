"""One shard of a trigram model, stored as an Elias-Fano trie (after Pibiri and Venturini, 2017).

Each root represents the word before the predicted word. It has two child levels: successors (words
seen after it) and contexts (words seen before it). Under each context, the leaf level stores the
words that complete the trigram, encoded compactly as their rank among the root's successors.

Each level has two monotone sequences (pointers and labels) and one byte per node for its quantized
Kneser-Ney probability or backoff weight. The leaf level is interpolated at query time.

A frequent word is split into several roots, or classes, each covering a subset of its contexts.
Their successors only provide ranks: the word's bigrams are summed across all its classes and
stored separately.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tastemesh.llm.elias_fano import MonotoneSequence, encode_monotone
from tastemesh.llm.files import Arrays
from tastemesh.llm.numbering import (
    sizes_to_offsets,
    hash_partition,
    factorize_sorted,
    is_run_start,
)

DISCOUNT = 0.85

# The low bits of a root hold its 1-based class id, or 0 if the word is not split.
CLASS_BITS = 24
MAX_CLASSES = (1 << CLASS_BITS) - 1

_CODEBOOK_SIZE = 256


class Trigrams(NamedTuple):
    """Ids of the previous word (``root``), the word before it (``older``) and the predicted word."""

    root: np.ndarray
    older: np.ndarray
    word: np.ndarray


class _Nodes(NamedTuple):
    """Sorted distinct (parent, label) pairs, and the node index of each input pair."""

    parent: np.ndarray
    label: np.ndarray
    of_pair: np.ndarray


class _LookupResult(NamedTuple):
    """A node's index (-1 if not found), rank among its siblings, and value (0 if not found)."""

    node: np.ndarray
    rank: np.ndarray
    value: np.ndarray


def is_class_root(roots: np.ndarray) -> np.ndarray:
    """Return a mask of the roots that are classes of a split word."""
    return roots & MAX_CLASSES > 0


def build_trie(
    trigrams: Trigrams,
    counts: np.ndarray,
    get_unigram_log_probs: Callable[[np.ndarray], np.ndarray],
) -> Arrays:
    """Build the trie levels from distinct trigrams, which must include every trigram of each root."""
    roots = _build_nodes(np.zeros_like(trigrams.root), trigrams.root)
    successors = _build_nodes(roots.of_pair, trigrams.word)
    contexts = _build_nodes(roots.of_pair, trigrams.older)
    first_successor = sizes_to_offsets(np.bincount(successors.parent))[roots.of_pair]
    leaves = _build_nodes(contexts.of_pair, successors.of_pair - first_successor)

    continuations = np.bincount(successors.of_pair)
    unigram_probs = 10 ** get_unigram_log_probs(successors.label)
    discounted_probs, root_weights = _discount_counts(continuations, successors.parent)
    bigram_probs = discounted_probs + root_weights[successors.parent] * unigram_probs
    is_split = is_class_root(roots.label)
    bigram_probs[is_split[successors.parent]] = root_weights[is_split] = 1
    trigram_probs, context_weights = _discount_counts(counts, contexts.of_pair)
    return {
        **_encode_level("roots", roots, 1, root_weights),
        **_encode_level("successors", successors, len(roots.label), bigram_probs),
        **_encode_level("contexts", contexts, len(roots.label), context_weights),
        **_encode_level(
            "leaves",
            leaves,
            len(contexts.label),
            np.bincount(leaves.of_pair, trigram_probs),
        ),
    }


def log_probabilities(
    trie: Arrays, trigrams: Trigrams, backoff_log_probs: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each word given the two preceding words.

    ``backoff_log_probs`` holds the values stored outside the shard: the bigram for a class root,
    otherwise the unigram.
    """
    root = _find_children(trie, "roots", np.zeros_like(trigrams.root), trigrams.root)
    successor = _find_children(trie, "successors", root.node, trigrams.word)
    context = _find_children(trie, "contexts", root.node, trigrams.older)
    leaf = _find_children(
        trie, "leaves", np.where(successor.node < 0, -1, context.node), successor.rank
    )
    bigram_log_probs = np.where(
        successor.node < 0, root.value + backoff_log_probs, successor.value
    )
    weighted_backoff = context.value + np.where(
        is_class_root(trigrams.root), backoff_log_probs, bigram_log_probs
    )
    return np.where(
        leaf.node < 0, weighted_backoff, np.log10(10**leaf.value + 10**weighted_backoff)
    )


def build_bigram_part(words: np.ndarray, continuations: np.ndarray) -> Arrays:
    """Build the trie level for a split word's distinct successors in one ``hash_partition`` partition."""
    successors = _build_nodes(np.zeros_like(words), words)
    total = continuations.sum()
    discounted_probs = np.bincount(
        successors.of_pair, (continuations - DISCOUNT) / total
    )
    return {
        **_encode_level("successors", successors, 1, discounted_probs),
        "sizes": np.array([total, len(words)]),
    }


def bigram_log_probabilities(
    parts: list[Arrays], words: np.ndarray, unigram_log_probs: np.ndarray
) -> np.ndarray:
    """Return each word's log10 probability after a split word, given all its bigram partitions."""
    total, num_distinct = np.sum([part["sizes"] for part in parts], axis=0)
    mass = DISCOUNT * num_distinct * 10**unigram_log_probs
    part_ids = hash_partition(words, len(parts))
    for part_id, part in enumerate(parts):
        indices = np.flatnonzero(part_ids == part_id)
        successor = _find_children(
            part, "successors", np.zeros_like(indices), words[indices]
        )
        mass[indices] += np.where(
            successor.node < 0, 0, part["sizes"][0] * 10**successor.value
        )
    return np.log10(mass / total)


def _build_nodes(parents: np.ndarray, labels: np.ndarray) -> _Nodes:
    stride = int(labels.max(initial=0)) + 1
    keys, inverse = factorize_sorted(parents * stride + labels)
    return _Nodes(*np.divmod(keys, stride), inverse)


def _discount_counts(
    counts: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discounted probabilities and each context's backoff weight."""
    totals = np.bincount(contexts, counts)
    return (counts - DISCOUNT) / totals[contexts], DISCOUNT * np.bincount(
        contexts
    ) / totals


def _encode_level(
    name: str, nodes: _Nodes, num_parents: int, values: np.ndarray
) -> Arrays:
    """Encode a level, offsetting labels by the previous parent's last label to keep them monotone."""
    deltas = np.where(
        is_run_start(nodes.parent), nodes.label + 1, np.diff(nodes.label, prepend=0)
    )
    child_counts = np.bincount(nodes.parent, minlength=num_parents)
    log_values = np.log10(values)
    # High-probability words occur most often, so they get the finest quantization steps.
    codes = np.rint(
        np.sqrt(np.abs(log_values / log_values.min(initial=-1))) * (_CODEBOOK_SIZE - 1)
    ).astype(np.uint8)
    bin_sizes = np.maximum(np.bincount(codes, minlength=_CODEBOOK_SIZE), 1)
    return {
        f"{name}.pointers": encode_monotone(sizes_to_offsets(child_counts)),
        f"{name}.labels": encode_monotone(sizes_to_offsets(deltas)),
        f"{name}.codes": codes,
        f"{name}.values": np.bincount(codes, log_values, _CODEBOOK_SIZE) / bin_sizes,
    }


def _find_children(
    trie: Arrays, name: str, parents: np.ndarray, labels: np.ndarray
) -> _LookupResult:
    """Look up child nodes, once per distinct (parent, label) pair. Parent -1 has no children."""
    pointers, stored_labels = (
        MonotoneSequence(trie[f"{name}.{part}"]) for part in ("pointers", "labels")
    )
    valid_idx = np.flatnonzero(parents >= 0)
    queries = _build_nodes(parents[valid_idx], labels[valid_idx])
    is_parent_start = is_run_start(queries.parent)
    parent_idx = is_parent_start.cumsum() - 1
    begin = pointers.at(queries.parent[is_parent_start])
    end = pointers.at(queries.parent[is_parent_start] + 1)
    positions, is_match = stored_labels.successor(
        stored_labels.at(begin)[parent_idx] + queries.label + 1
    )
    exists = (is_match & (positions <= end[parent_idx]))[queries.of_pair]

    result = _LookupResult(
        np.full(len(parents), -1), np.zeros_like(parents), np.zeros(len(parents))
    )
    matched_idx = valid_idx[exists]
    query_idx = queries.of_pair[exists]
    result.node[matched_idx] = node = positions[query_idx] - 1
    result.rank[matched_idx] = node - begin[parent_idx[query_idx]]
    result.value[matched_idx] = trie[f"{name}.values"][trie[f"{name}.codes"][node]]
    return result
