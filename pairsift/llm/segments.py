"""Maximal-scoring segments of a sequence and their statistical significance."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


def best_scores(weights: np.ndarray) -> np.ndarray:
    """Return the maximum score of a segment ending at each offset from 0 to ``len(weights)``."""
    prefix_sums = np.zeros(len(weights) + 1)
    np.cumsum(weights, out=prefix_sums[1:])
    return prefix_sums - np.minimum.accumulate(prefix_sums)


def maximal_segments(weights: np.ndarray, min_score: float) -> list[Segment]:
    """Find all maximal segments scoring at least `min_score` (Ruzzo and Tompa, 1999).

    Runs in linear time. No maximal segment crosses an offset whose best score is zero, so the
    sequence is split at those offsets and only regions whose peak reaches `min_score` are scanned.
    """
    scores = best_scores(weights)
    starts = np.flatnonzero(scores <= 0)
    ends = np.append(starts[1:] - 1, len(weights))
    peaks = np.maximum.reduceat(scores, starts)
    is_candidate = (peaks > 0) & (peaks >= min_score)
    regions = np.column_stack([starts, ends])[is_candidate].tolist()
    return [
        Segment(start + segment.start, start + segment.end, segment.score)
        for start, end in regions
        for segment in _scan_segments(weights[start:end].tolist())
        if segment.score >= min_score
    ]


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    last_lower: int


def _scan_segments(weights: list[float]) -> list[Segment]:
    """Run the Ruzzo-Tompa scan over `weights`.

    A new segment is merged with the nearest candidate that starts at a lower prefix sum, provided
    that candidate also ends at a lower prefix sum.
    """
    stack: list[_Candidate] = []
    total = 0.0
    for position, weight in enumerate(weights):
        start, total_before = position, total
        total += weight
        while weight > 0:
            lower_idx = len(stack) - 1
            while lower_idx >= 0 and stack[lower_idx].total_before >= total_before:
                lower_idx = stack[lower_idx].last_lower
            if lower_idx < 0 or stack[lower_idx].total_after >= total:
                stack.append(
                    _Candidate(start, position + 1, total_before, total, lower_idx)
                )
                break
            start = stack[lower_idx].start
            total_before = stack[lower_idx].total_before
            del stack[lower_idx:]
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in stack]


@dataclass(frozen=True)
class ChanceModel:
    """Extreme-value null distribution of segment scores (Karlin and Altschul, 1990).

    In n benign tokens, the expected number of segments scoring at least s is
    ``n * exp(log_rate - decay * s)``.
    """

    decay: float
    log_rate: float

    @staticmethod
    def fit(peaks: np.ndarray, lengths: np.ndarray) -> "ChanceModel":
        """Fit a Gumbel distribution to the peak scores of benign sequences by maximum likelihood.

        A peak of zero is a censored observation: it only means that no segment scored above zero.
        One pseudo-observation with a score of one keeps the fit defined when all peaks are zero.
        """
        peaks, lengths = np.append(peaks, 1), np.maximum(np.append(lengths, 1), 1)
        positive_peaks = peaks[peaks > 0]
        decays = np.geomspace(0.05, 50, 300)
        log_totals = [
            np.logaddexp.reduce(np.log(lengths) - decay * peaks) for decay in decays
        ]
        log_rates = np.log(len(positive_peaks)) - np.array(log_totals)
        best_idx = np.argmax(
            np.log(decays) + log_rates - decays * positive_peaks.mean()
        )
        return ChanceModel(float(decays[best_idx]), float(log_rates[best_idx]))

    def threshold(self, length: int, p_value: float) -> float:
        """Return the score that a benign sequence reaches with probability `p_value`."""
        return (
            np.log(max(length, 1) / -np.log1p(-p_value)) + self.log_rate
        ) / self.decay

    def surprise(self, length: int, score: float) -> float:
        """Return the negative log probability that a benign sequence reaches `score`."""
        log_expected = np.log(max(length, 1)) + self.log_rate - self.decay * score
        if log_expected < -30:
            return float(-log_expected)
        return float(-np.log(-np.expm1(-np.exp(min(log_expected, 30)))))
