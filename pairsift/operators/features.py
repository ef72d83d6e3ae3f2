"""Features: the phrases and phrase pairs that a selection should cover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from pairsift.functions.phrases import (
    has_irregular_whitespace,
    source_field,
    target_field,
)
from pairsift.operators.ngrams import DEFAULT_MAX_ORDER, ngrams
from pairsift.plans.joins import lookup
from pairsift.plans.staging import evaluate_once, stage

FEATURE = ("src_phrase", "trg_phrase")

# Punctuation that occurs in nearly every sentence and is uninformative as a standalone feature.
STOP_PHRASES = (".", ",")


def parse_features(lines: DataFrame, column: str = "text") -> DataFrame:
    """Parse each feature line into source and target phrase columns. No line is rejected."""
    return evaluate_once(
        lines, src_phrase=source_field(column), trg_phrase=target_field(column)
    )


def drop_stop_features(
    features: DataFrame, stop_phrases: Sequence[str] = STOP_PHRASES
) -> DataFrame:
    """Drop features whose entire source phrase is in `stop_phrases`. Longer phrases are kept."""
    return features.where(~col("src_phrase").isin(list(stop_phrases)))


def distinct_features(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate features within each `by` group.

    The same source phrase with and without a target counts as two features.
    """
    return features.select(*by, *FEATURE).distinct()


def count_features(features: DataFrame, count_column: str) -> DataFrame:
    """Return each distinct feature with its number of occurrences in `count_column`."""
    return features.groupBy(*FEATURE).agg(count("*").alias(count_column))


def line_features(lines: DataFrame) -> DataFrame:
    """Parse an n-gram file or phrase table, dropping stop features and keeping duplicates."""
    return drop_stop_features(parse_features(lines))


def seed_features(seed: DataFrame, max_order: int = DEFAULT_MAX_ORDER) -> DataFrame:
    """Extract n-gram features from a seed text, keeping duplicates and the seed's other columns.

    N-grams are parsed as feature lines, so the result matches reading them from an n-gram file.
    """
    return drop_stop_features(parse_features(ngrams(seed, max_order), "ngram"))


def seed_features_by_order(seed: DataFrame, max_orders: Sequence[int]) -> DataFrame:
    """Return the seed's features, repeated for each ``max_order`` with ``n <= max_order``."""
    features = seed_features(seed, max(max_orders))
    orders = explode(lit(sorted(set(max_orders))))
    return features.withColumn("max_order", orders).where("n <= max_order")


def as_features(df: DataFrame, column: str) -> DataFrame:
    """Convert a phrase column to source-only features with an empty target phrase."""
    return df.withColumns({"src_phrase": col(column), "trg_phrase": lit("")})


def find_ineffective_lines(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the feature file lines that cannot affect a selection, each with a ``reason``.

    `lines` must have ``line_no`` and ``text``; the `by` columns identify the file.
    """
    parsed = parse_features(lines)
    duplicates = (
        parsed.groupBy(*by, *FEATURE)
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("n_lines"))
        .where("n_lines > 1")
    )
    source = col("src_phrase")
    reason = (
        when(source == "", "empty_source")
        .when(source.isin(*STOP_PHRASES), "stop_feature")
        .when(
            has_irregular_whitespace(source) | has_irregular_whitespace("trg_phrase"),
            "unmatchable",
        )
        .when(col("line_no") > col("first_line_no"), "repeat")
    )
    return (
        lookup(parsed, stage(duplicates), [*by, *FEATURE], "left")
        .select(*by, "line_no", "text", reason.alias("reason"))
        .where("reason IS NOT NULL")
    )
