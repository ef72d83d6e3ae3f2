"""Plain Python reference implementations for testing the operators, using exact fractions.

A corpus is a dict mapping each pair ID to its source and target texts. A feature is a tuple of
source and target phrases.
"""

import math
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction

import numpy as np

_NOT_SEPARATORS = "\x85\N{NO-BREAK SPACE}\N{FIGURE SPACE}\N{NARROW NO-BREAK SPACE}"
_PADDING = "".join(map(chr, range(33)))


def tokens(text: str | None) -> list[str]:
    normalised = "".join(
        " " if c.isspace() and c not in _NOT_SEPARATORS else c for c in text or ""
    )
    return [token for token in normalised.split(" ") if token]


def pieces(text: str | None) -> list[str]:
    if not text:
        return [] if text is None else [""]
    parts = text.split(" ")
    while parts and not parts[-1]:
        parts.pop()
    return parts


def size(texts: tuple) -> int:
    return sum(len(pieces(text)) for text in texts)


def ngrams(words: list[str], max_order: int = 3) -> list[str]:
    orders = range(1, max_order + 1)
    return [
        " ".join(words[i : i + n]) for n in orders for i in range(len(words) - n + 1)
    ]


def fields(line: str) -> tuple[str, str]:
    source, target, *_ = (field.strip(_PADDING) for field in [*line.split("|||"), ""])
    return source, target


def line_features(lines: Iterable[str]) -> set[tuple[str, str]]:
    return {feature for feature in map(fields, lines) if feature[0] not in (".", ",")}


def seed_features(seed: Iterable[str], max_order: int = 3) -> set[tuple[str, str]]:
    return line_features(
        g for line in seed for g in ngrams(line.strip().split(" "), max_order)
    )


def starts(text: str | None, phrase: str) -> list[int]:
    words = tokens(text)
    phrase_words = phrase.split(" ")
    return [
        i for i in range(len(words)) if words[i : i + len(phrase_words)] == phrase_words
    ]


def matches(corpus: dict, features: set) -> dict[int, set]:
    """Return the matching features by pair ID, omitting pairs with no match."""
    features_by_pair = {
        pair_id: {
            f for f in features if starts(src, f[0]) and (not f[1] or starts(trg, f[1]))
        }
        for pair_id, (src, trg) in corpus.items()
    }
    return {
        pair_id: matched for pair_id, matched in features_by_pair.items() if matched
    }


def rounded_log(value: Fraction) -> float:
    return round(math.log(value.numerator) - math.log(value.denominator), 9)


def scores(
    corpus: dict,
    features: set,
    cap: int,
    decay: float = 0.5,
    relevance: Callable | None = None,
) -> dict[int, float]:
    hits = defaultdict(list)
    for pair_id, matched in matches(corpus, features).items():
        for feature in matched:
            tiebreak = -relevance(corpus[pair_id], feature) if relevance else 0
            hits[feature].append(
                (Fraction(size(corpus[pair_id]), len(matched)), tiebreak, pair_id)
            )
    totals = defaultdict(Fraction)
    for feature_hits in hits.values():
        for rank, (norm_len, _, pair_id) in enumerate(sorted(feature_hits)[:cap]):
            totals[pair_id] += Fraction(decay) ** rank / norm_len
    return {pair_id: rounded_log(total) for pair_id, total in totals.items()}


def select(
    corpus: dict, features: set, n: int, cap: int | None = None, **options
) -> list[tuple]:
    """Return the rank, ID, texts and score of the top `n` pairs."""
    pair_scores = scores(corpus, features, n if cap is None else cap, **options)
    top_ids = sorted(pair_scores, key=lambda pair_id: (-pair_scores[pair_id], pair_id))[
        :n
    ]
    return [(rank, i, *corpus[i], pair_scores[i]) for rank, i in enumerate(top_ids)]


def select_greedily(corpus: dict, features: set, n_picks: int) -> list[tuple]:
    remaining = matches(corpus, features)
    coverage = Counter()
    selected = []
    while remaining and len(selected) < n_picks:
        gains = {
            i: sum(Fraction(1, 2 ** coverage[f]) for f in remaining[i])
            for i in remaining
        }
        neg_score, pair_id = min(
            (-rounded_log(gains[i] / size(corpus[i])), i) for i in remaining
        )
        coverage.update(remaining.pop(pair_id))
        selected.append((len(selected) + 1, pair_id, -neg_score))
    return selected


def apply_updates(corpus: dict, updates: Iterable[tuple]) -> dict:
    updated = dict(corpus)
    for _, pair_id, deleted, _, src, trg, _ in sorted(
        updates, key=lambda u: (u[-1], u[0])
    ):
        updated[pair_id] = None if deleted else (src, trg)
    return {pair_id: texts for pair_id, texts in updated.items() if texts}


def density(texts: tuple, feature: tuple) -> Fraction:
    return Fraction(len(starts(texts[0], feature[0])), len(tokens(texts[0])))


def one_byte_norm(length: int) -> np.float32:
    """Return ``1 / sqrt(length)`` truncated to the top two stored mantissa bits."""
    (bits,) = struct.unpack("i", struct.pack("f", 1 / math.sqrt(length)))
    return np.float32(struct.unpack("f", struct.pack("i", bits >> 21 << 21))[0])


def tf_idf(corpus: dict) -> Callable:
    """Return a function that computes a pair's TF-IDF score for a feature in single precision."""
    f32 = np.float32
    doc_freqs = [
        Counter(word for texts in corpus.values() for word in set(tokens(texts[side])))
        for side in (0, 1)
    ]

    def compute_idf(side: int, phrase: str) -> np.float32:
        counts = (doc_freqs[side][word] for word in phrase.split(" "))
        return sum((f32(math.log(len(corpus) / (n + 1)) + 1) for n in counts), f32(0))

    def score_pair(texts: tuple, feature: tuple) -> float:
        idfs = {
            side: compute_idf(side, phrase)
            for side, phrase in enumerate(feature)
            if phrase
        }
        query_norm = f32(1 / math.sqrt(sum((v * v for v in idfs.values()), f32(0))))
        total = f32(0)
        for side, idf in idfs.items():
            tf = f32(math.sqrt(len(starts(texts[side], feature[side]))))
            length = sum(
                len(re.findall("(?s).{1,255}", token)) for token in tokens(texts[side])
            )
            total += tf * (query_norm * idf * idf) * one_byte_norm(length)
        return float(total)

    return score_pair
