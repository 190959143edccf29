"""Lexicon and regex labeling functions (voters) that flag toxic text.

A term is either a whole lowercase word or a stem, written as a word prefix followed by ``*``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemesh.llm.corpus import Columns
from tastemesh.llm.numbering import distinct_pairs, offsets_to_run_ids
from tastemesh.llm.words import NON_ALPHANUMERIC, lookup_vocab_ids, tokenize_texts

STEM_LENGTHS = (4, 5, 6)

# Abusive English terms by category. Terms in other languages are learned from labelled rows.
LEXICONS = {
    "wit": "idiot* moron* stupid* imbeci* dumb dumbass cretin* dimwit* halfwit brainless",
    "worth": "loser losers worthless pathetic useless clown clowns lowlife jerk jerks",
    "filth": "scum scumbag trash garbage vermin filth filthy disgusting repulsive subhuman",
    "profanity": "fuck* shit shitty bullshit bitch* asshole assholes bastard bastards cunt*",
}

# Regexes for phrases and writing styles that are common in abusive text.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a total|an utter|the worst)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna) (?:kill|hurt|beat|end) you\b|\bkill yourself\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|screw you|get lost|nobody (?:likes|wants) you)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[1!]d[i1!][o0]t)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!{2,}",
}

_OTHER_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


class Terms:
    """The words and stems of a tokenized batch of texts."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        normalized = pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")
        vocabulary, self._ids, offsets = tokenize_texts(normalized, NON_ALPHANUMERIC)
        self.lengths = np.diff(offsets)
        self._rows = offsets_to_run_ids(offsets)
        words = pc.utf8_lower(vocabulary)
        self._forms = [
            words,
            *(_extract_stems(words, length) for length in STEM_LENGTHS),
        ]

    def mentions(self, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Find the distinct words in each text that match any of ``terms``, which must be unique.

        Returns the row index of each match and, for each form of the word (whole word or stem),
        the index of the matching term or -1.
        """
        term_array = pa.array(terms, pa.string())
        term_ids = np.column_stack(
            [lookup_vocab_ids(form, term_array) for form in self._forms]
        )
        matches = np.flatnonzero((term_ids >= 0).any(1)[self._ids])
        rows, word_ids = distinct_pairs(self._rows[matches], self._ids[matches])
        return rows, term_ids[word_ids]

    def find(self, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, term index) pairs of all matches, in ascending order."""
        rows, term_ids = self.mentions(terms)
        return distinct_pairs(
            rows[np.nonzero(term_ids >= 0)[0]], term_ids[term_ids >= 0]
        )

    def by_form(self) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield (row indices, terms) for each text's distinct words, then for each stem length."""
        rows, word_ids = distinct_pairs(self._rows, self._ids)
        return ((rows, form.take(word_ids)) for form in self._forms)

    def tally(self, labels: np.ndarray) -> Columns:
        """Count each term's toxic and clean mentions, once per distinct matching word in a text."""
        rows, word_ids = distinct_pairs(self._rows, self._ids)
        mentions = [
            np.bincount(word_ids, weights[rows]) for weights in (labels, 1 - labels)
        ]
        columns = [
            np.tile(counts, len(self._forms)).astype(float) for counts in mentions
        ]
        table = pa.table(
            [pa.concat_arrays(self._forms), *columns], ["term", "toxic", "clean"]
        )
        grouped = table.drop_null().group_by("term", use_threads=False)
        sums = grouped.aggregate([("toxic", "sum"), ("clean", "sum")])
        return [
            sums[name].combine_chunks() for name in ("term", "toxic_sum", "clean_sum")
        ]


@dataclass(frozen=True)
class Lexicon:
    """Flags a text whose term mentions reach both a minimum count and a fraction of its words."""

    terms: list[str]
    least_mentions: int = 1
    least_share: float = 0.0


@dataclass(frozen=True)
class Voters:
    """Named lexicons and RE2 patterns."""

    lexicons: dict[str, Lexicon]
    patterns: dict[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @cached_property
    def terms(self) -> list[str]:
        return sorted(
            {term for lexicon in self.lexicons.values() for term in lexicon.terms}
        )

    @cached_property
    def _members(self) -> list[np.ndarray]:
        """Per-lexicon membership masks over ``terms``, with a trailing False for no match (-1)."""
        term_sets = (set(lexicon.terms) for lexicon in self.lexicons.values())
        return [
            np.array([*(term in term_set for term in self.terms), False])
            for term_set in term_sets
        ]

    def vote(self, batch: Terms) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter."""
        (rows, term_ids), votes = batch.mentions(self.terms), []
        for lexicon, member_mask in zip(self.lexicons.values(), self._members):
            in_lexicon = member_mask[term_ids].any(1)
            thresholds = np.maximum(
                lexicon.least_mentions, lexicon.least_share * batch.lengths
            )
            votes.append(
                np.bincount(rows[in_lexicon], minlength=len(thresholds)) >= thresholds
            )
        for pattern in self.patterns.values():
            votes.append(np.asarray(pc.match_substring_regex(batch.texts, pattern)))
        return np.column_stack(votes)


def build_standard_voters(
    mined_terms: list[str], secondary_terms: Sequence[str] = ()
) -> Voters:
    """Create the built-in voters, plus voters for ``mined_terms`` (sorted strongest first).

    A single offensive word may be incidental or quoted, so some voters require several matches.
    ``secondary_terms``, which only co-occurred with stronger terms, get a separate voter.
    """
    lexicons = {name: Lexicon(terms.split()) for name, terms in LEXICONS.items()}
    stems = [term for term in mined_terms if term.endswith("*")]
    words = [term for term in mined_terms if not term.endswith("*")]
    builtin_terms = " ".join(LEXICONS.values()).split()
    midpoint = (len(words) + 1) // 2
    lexicons |= {
        "strong_mined_words": Lexicon(words[:midpoint]),
        "weak_mined_words": Lexicon(words[midpoint:]),
        "mined_stems": Lexicon(stems),
        "accompanying_terms": Lexicon([*secondary_terms]),
        "two_words": Lexicon(builtin_terms + words, 2),
        "two_terms": Lexicon(builtin_terms + mined_terms, 2),
        "three_terms": Lexicon(builtin_terms + mined_terms, 3),
        "recurring_terms": Lexicon(builtin_terms + mined_terms, 2, 1 / 1000),
        "dense_terms": Lexicon(builtin_terms + mined_terms, 1, 1 / 200),
    }
    return Voters(
        {name: lexicon for name, lexicon in lexicons.items() if lexicon.terms}, PATTERNS
    )


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return the stem of each word, or null if the word is shorter than ``length``."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.less(pc.utf8_length(words), length), None, stems)
