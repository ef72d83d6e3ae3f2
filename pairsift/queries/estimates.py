"""Approximate queries that are cheaper than their exact counterparts."""

from pyspark.sql import DataFrame, SparkSession

from pairsift.operators import estimates
from pairsift.operators.selection import best_pairs
from pairsift.queries.common import (
    file_features,
    seed_candidates,
    sentence_pairs,
    setting_for_fraction,
)


def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct 1- to 3-gram counts per side, for sizing an index or a run."""
    return estimates.distinct_ngram_estimates(sentence_pairs(spark, data_dir))


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find n-grams in roughly 0.5% or more of source texts. These are hot keys for any seed."""
    return estimates.frequent_ngrams(sentence_pairs(spark, data_dir), min_share=0.0045)


def approx_norm_len_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of words per matched feature. Low values mean the corpus suits a test set."""
    candidates = seed_candidates(spark, data_dir, by=["test_set"])
    quantiles_df = estimates.norm_len_quantiles(
        candidates, percents=(1, 5, 25, 50, 75, 95)
    )
    return quantiles_df.select("test_set", "pct", "n_candidates", "norm_len")


def approx_feature_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pairs that match each phrase table entry."""
    features_df = file_features(spark, data_dir, "phrase_lines")
    return estimates.feature_hit_estimates(sentence_pairs(spark, data_dir), features_df)


def approx_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 5% of the corpus, scoring only the top-ranked matches of each feature.

    Each score underestimates the exact score by at most 0.01.
    """
    setting = setting_for_fraction(sentence_pairs(spark, data_dir))
    return best_pairs(
        seed_candidates(spark, data_dir), setting, tolerance=0.01
    ).rows.drop("rank")
