"""Queries that score sentence pairs against the test sets and explain the scores."""

from pyspark.sql import DataFrame, SparkSession

from pairsift.operators.explanation import (
    explain_scores,
    top_per_feature,
    top_per_seed_line,
)
from pairsift.operators.features import seed_features
from pairsift.queries.common import TRAINING_PAIRS, seed_candidates, seed_lines


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that match a seed feature, with their word count per matched feature."""
    return seed_candidates(spark, data_dir).rows.select(
        "pair_id", "size", "n_features", "norm_len"
    )


def top_pairs_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pairs per seed feature, with the exponent each match contributes."""
    return top_per_feature(seed_candidates(spark, data_dir), cap=100)


def top_pairs_per_seed_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-contributing pairs per seed line, for per-line model adaptation."""
    features_df = seed_features(seed_lines(spark, data_dir))
    return top_per_seed_line(seed_candidates(spark, data_dir), features_df, n=10)


def explain_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's score, its underlying rank positions and its top contributing phrase."""
    return explain_scores(seed_candidates(spark, data_dir), cap=TRAINING_PAIRS)
