"""Per-token toxicity weights, estimated as log-odds under Dirichlet priors.

The prior is a mixture of two Dirichlet distributions over a term's two classes. Nearly all terms
are *neutral*: their toxic rate differs from the base rate only through topic and language noise.
A few are *informative*. A term is more likely to be informative if other words with the same stem
are, so a handful of examples generalizes to all forms of a word.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word's terms are the full word plus an end-of-word marker, and its stems of these lengths.
_END_OF_WORD = "$"
_STEM_LENGTHS = (7, 6, 5, 4)

# Terms with a lower count back off to the weight of their stem.
MIN_TERM_COUNT = 2


class Tokens:
    """Flattened tokens of a batch of texts: lowercased runs of letters, digits and underscores.

    `words` holds the distinct tokens. `word_of` and `text_of` give each token's index into `words`
    and the input texts, and `spans` gives its start and end code point offsets within its text.
    """

    def __init__(self, texts: Sequence[str]):
        # The dotted capital I is the only character whose length changes when lowercased.
        joined = "".join(text.replace("İ", "i").lower() + " " for text in texts)
        is_word = _word_character_mask()[
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ]
        boundaries = np.flatnonzero(np.diff(is_word, prepend=False))
        encoded = _extract_substrings(joined, boundaries).dictionary_encode()
        self.words = encoded.dictionary
        self.word_of = encoded.indices.to_numpy()

        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._bounds = np.searchsorted(boundaries[::2], text_offsets)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self._bounds))
        self.spans = boundaries.reshape(-1, 2) - text_offsets[self.text_of, None]

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-token values into one array per text."""
        return [
            values[text_slice]
            for text_slice in map(slice, self._bounds, self._bounds[1:])
        ]


@cache
def _word_character_mask() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    return np.char.isalnum(characters) | (characters == "_")


def _extract_substrings(text: str, boundaries: np.ndarray) -> pa.StringArray:
    """Extract the substrings delimited by alternating start and end offsets in `boundaries`."""
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = np.append(
        np.flatnonzero(data >> 6 != 0b10)[boundaries], len(data)
    ).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return segments.take(np.arange(0, len(boundaries), 2))


def extract_terms(words: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return all terms (full words, then stems by descending length) and their word indices."""
    lengths = pc.utf8_length(words).to_numpy()
    terms = [pc.binary_join_element_wise(words, _END_OF_WORD, "")]
    word_indices = [np.arange(len(words))]
    for length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths >= length))
        terms.append(pc.utf8_slice_codeunits(words.take(word_indices[-1]), 0, length))
    return pa.concat_arrays(terms), np.concatenate(word_indices)


class TermTree:
    """Prefix tree in which each term's parent is its next shorter stem.

    Term ids start at 1. The root has id 0 and matches any word.
    """

    def __init__(self, terms: pa.StringArray):
        self._terms = terms
        parent_stems = pa.array(
            [term[:-1][: _STEM_LENGTHS[0]] for term in terms.to_pylist()], pa.string()
        )
        self.parents = np.append(0, self._numbers(parent_stems))
        self._depths = np.append(0, pc.utf8_length(parent_stems)).astype(np.int8)

    def __len__(self) -> int:
        return len(self._terms)

    def levels(self) -> list[np.ndarray]:
        """Return term ids grouped by depth, with parents before their children."""
        return [
            np.flatnonzero(self._depths == depth + 1)
            for depth in range(_STEM_LENGTHS[0])
        ]

    def look_up(self, tokens: Tokens) -> np.ndarray:
        """Return the term id of each token's word, falling back to its longest known stem."""
        terms, word_indices = extract_terms(tokens.words)
        term_ids = np.append(self._numbers(terms), 0)
        matches = np.flatnonzero(term_ids)
        first_match = np.full(len(tokens.words), len(terms))
        np.minimum.at(first_match, word_indices[matches], matches)
        return term_ids[first_match][tokens.word_of]

    def _numbers(self, terms: pa.StringArray) -> np.ndarray:
        return pc.index_in(terms, self._terms).fill_null(-1).to_numpy() + 1


@dataclass(frozen=True)
class MixturePrior:
    """Dirichlet mixture prior with a neutral and an informative component.

    :param neutral_strength: total pseudo-count that shrinks a neutral term towards the base rate.
    :param telling_counts: non-toxic and toxic pseudo-counts of an informative term.
    :param telling_chance: prior probability that a term is informative, given a neutral stem.
    :param heredity: increase in that probability when the stem is informative.
    """

    neutral_strength: float = 30.0
    telling_counts: tuple[float, float] = (0.5, 3.0)
    telling_chance: float = 0.001
    heredity: float = 0.5

    def log_odds(self, tree: TermTree, counts: np.ndarray) -> np.ndarray:
        """Compute log-odds for the root and each term from per-term non-toxic and toxic counts."""
        counts = np.vstack([[0, 0], counts])
        base_rate = (counts[:, 1].sum() + 0.5) / (counts.sum() + 1)
        priors = np.full(len(counts), self.telling_chance)
        toxic_rates = np.full(len(counts), base_rate)
        for level in tree.levels():
            term_counts = counts[level]
            parents = tree.parents[level]
            sibling_counts = np.maximum(counts[parents] - term_counts, 0)
            stem_boost = self.heredity * self._posterior(
                sibling_counts, priors[parents], base_rate
            )
            priors[level] = np.where(
                sibling_counts.any(axis=1),
                self.telling_chance + stem_boost,
                priors[parents],
            )
            smoothed_counts = term_counts + self.telling_counts
            excess_rate = (
                smoothed_counts[:, 1] / smoothed_counts.sum(axis=1) - base_rate
            )
            expected_rate = base_rate + excess_rate * self._posterior(
                term_counts, priors[level], base_rate
            )
            toxic_rates[level] = np.where(
                term_counts.sum(axis=1) >= MIN_TERM_COUNT,
                expected_rate,
                toxic_rates[parents],
            )
        return logit(toxic_rates) - logit(base_rate)

    def _posterior(
        self, counts: np.ndarray, priors: np.ndarray, base_rate: float
    ) -> np.ndarray:
        """Return the posterior probability that each row of counts is from an informative term."""
        neutral_counts = (
            self.neutral_strength * (1 - base_rate),
            self.neutral_strength * base_rate,
        )
        log_bayes_factor = _log_likelihood(
            counts, self.telling_counts
        ) - _log_likelihood(counts, neutral_counts)
        return logistic(logit(priors) + log_bayes_factor)


def _log_likelihood(
    counts: np.ndarray, pseudo_counts: tuple[float, float]
) -> np.ndarray:
    """Return each row's Dirichlet-multinomial log-likelihood, up to a prior-independent term."""
    by_class = map(_log_rising_factorial, pseudo_counts, counts.T)
    return sum(by_class) - _log_rising_factorial(sum(pseudo_counts), counts.sum(axis=1))


def _log_rising_factorial(base: float, steps: np.ndarray) -> np.ndarray:
    unique_steps, inverse = np.unique(steps, return_inverse=True)
    return np.array(
        [math.lgamma(base + n) - math.lgamma(base) for n in unique_steps.tolist()]
    )[inverse]


def logit(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability / (1 - probability))


def logistic(log_odds: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -log_odds))
