"""Word counts and data quality checks on the pair sizes used to normalize scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, explode, size

from pairsift.functions.tokens import (
    piece_count,
    seed_tokens,
    space_tokens,
    whitespace_tokens,
)
from pairsift.operators.corpus import PAIR_KEY, explode_sides, with_size
from pairsift.plans.ranking import running_total
from pairsift.plans.staging import evaluate_once, repartition_small_input, stage


def explode_words(lines: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per ``word``, split on single spaces. Empty words are kept."""
    return lines.withColumn("word", explode(space_tokens("text"))).drop("text")


def word_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``freq`` of each ``word`` in ``text``, grouped by the `by` columns."""
    return explode_words(lines).groupBy(*by, "word").agg(count("*").alias("freq"))


def most_frequent_words(lines: DataFrame, n: int) -> list[str]:
    """Return the `n` most frequent non-empty words, breaking ties lexicographically."""
    counts = word_counts(repartition_small_input(lines)).where("word <> ''")
    return [row.word for row in counts.orderBy(desc("freq"), "word").limit(n).collect()]


def unknown_words(
    seed: DataFrame, vocab_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the seed words missing from `vocab_counts`, with their ``freq`` and ``n_lines``."""
    return (
        seed.select(*by, "line_no", explode(seed_tokens("text")).alias("word"))
        .where("word <> ''")
        .groupBy(*by, "word")
        .agg(count("*").alias("freq"), count_distinct("line_no").alias("n_lines"))
        # Spark would push an anti-join below the aggregation, where frequent words are hot keys.
        .join(vocab_counts.selectExpr("word", "freq AS known_freq"), "word", "left")
        .where("known_freq IS NULL")
        .select(*by, "word", "freq", "n_lines")
    )


def size_distribution(corpus: DataFrame) -> DataFrame:
    """Return ``n_pairs`` per ``size`` and the cumulative share of pairs of that size or smaller."""
    counts = with_size(corpus).groupBy("size").agg(count("*").alias("n_pairs"))
    sizes = stage(counts, n_pairs=F.sum("n_pairs"))
    share = col("running_total") / (sizes.facts["n_pairs"] or 1)
    totals = running_total(sizes, "n_pairs", ["size"])
    return totals.select("size", "n_pairs", share.alias("cumulative_share"))


def find_token_count_mismatches(
    corpus: DataFrame, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Find texts whose ``n_pieces``, which determines their size, differs from ``n_tokens``."""
    texts = explode_sides(corpus, key).where("text IS NOT NULL")
    n_tokens = size(whitespace_tokens("text"))
    with_counts = evaluate_once(texts, n_pieces=piece_count("text"), n_tokens=n_tokens)
    return with_counts.where("n_pieces <> n_tokens").drop("text")
