"""Rule-based quality filtering as a cascade that short-circuits on the first rejection."""

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from pairsift.llm.documents import text_of
from pairsift.llm.workers import apply_per_text

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_DIGITS = b"0123456789"


class TextMetrics:
    """Metrics for one UTF-8 text, each computed lazily on first access."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.text.translate(None, _WHITESPACE).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, _SYMBOLS))

    @cached_property
    def n_digits(self) -> int:
        return len(self.text) - len(self.text.translate(None, _DIGITS))

    @cached_property
    def n_upper_words(self) -> int:
        """Number of words with at least one uppercase ASCII letter and no lowercase ones."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated trigrams, including the first occurrence."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:], strict=False))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return len({start + offset for start in starts for offset in range(3)})


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], bool]


DEFAULT_RULES = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repeated_phrases", lambda m: 2 * m.n_repeat_words > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("symbols", lambda m: m.n_symbols > 0 and 10 * m.n_symbols > m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("shouting", lambda m: 10 * m.n_upper_words > 6 * m.n_words),
    Rule("numbers", lambda m: 2 * m.n_digits > m.word_chars),
)


@dataclass(frozen=True)
class RuleProfile:
    """CPU time per rule on a sample, and text counts for each combination of failed rules."""

    nanoseconds: list[int]
    outcomes: dict[frozenset[int], int]

    def best_order(self) -> list[int]:
        """Return rule indexes, greedily ordered by most rejections per unit of cost.

        A rule's rejection count includes only texts that passed all earlier rules.
        """
        order, remaining, passing = (
            [],
            list(range(len(self.nanoseconds))),
            self.outcomes,
        )
        while remaining:
            rejected = {
                i: sum(n for rules, n in passing.items() if i in rules)
                for i in remaining
            }
            cost = {i: max(self.nanoseconds[i], 1) for i in remaining}
            _, _, best = min((-rejected[i] / cost[i], cost[i], i) for i in remaining)
            order.append(best)
            remaining.remove(best)
            passing = {rules: n for rules, n in passing.items() if best not in rules}
        return order


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = 2000
) -> RuleProfile:
    """Profile each rule in isolation on about `sample_size` texts sampled from the whole table."""

    def profile_text(text: bytes) -> tuple[list[int], list[int]]:
        failed_rules, costs = [], []
        for index, rule in enumerate(rules):
            start = time.thread_time_ns()
            if rule.rejects(TextMetrics(text)):
                failed_rules.append(index)
            costs.append(time.thread_time_ns() - start)
        return failed_rules, costs

    sample = docs.select("text").sample(
        sample_size / max(docs.count(), sample_size), seed=0
    )
    schema = "rejecting array<int>, costs array<long>"
    results = apply_per_text(
        sample, profile_text, [text_of(sample).cast("binary")], schema
    )
    costs = array(*(F.sum(col("costs")[index]) for index in range(len(rules))))
    by_outcome = results.groupBy("rejecting")
    totals = by_outcome.agg(count("*").alias("n"), costs.alias("costs")).collect()
    return RuleProfile(
        [sum(row.costs[index] for row in totals) for index in range(len(rules))],
        {frozenset(row.rejecting): row.n for row in totals},
    )


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules to each text in the given order, stopping at the first rejection."""

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        reason = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return reason is None, reason, *(getattr(metrics, name) for name in report)

    schema = ", ".join(
        ["kept boolean, rejected_by string", *(f"{name} long" for name in report)]
    )
    return apply_per_text(docs, evaluate_text, [text_of(docs).cast("binary")], schema)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the :class:`TextMetrics` counts listed in `report`.

    A text is kept if no rule rejects it. The sample only affects rule order, and therefore which
    rule ``rejected_by`` reports when several apply. No text is shuffled.

    Each row is evaluated independently and in full, regardless of its ID or length, so duplicate
    rows get the same result. Null and empty texts have no words, so the default rules reject them.
    Empty input returns no rows.
    """
    order = profile_rules(docs, rules, sample_size).best_order()
    return apply_cascade(docs, [rules[index] for index in order], report)
