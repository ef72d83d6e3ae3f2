"""Queries that expose the intermediate results of preparation and selection for inspection."""

from pyspark.sql import DataFrame, SparkSession

from pairsift.functions import tokens
from pairsift.jobs.preparation import store_pairs
from pairsift.operators import alignment, corpus, explanation, features, scoring
from pairsift.operators.features import FEATURE
from pairsift.operators.ngrams import ngrams
from pairsift.plans.staging import stage
from pairsift.queries.common import (
    LANGUAGES,
    TRAINING_PAIRS,
    output_folder,
    seed_candidates,
    seed_lines,
    sentence_pairs,
    raw_corpus_lines,
)
from pairsift.queries.corpora import check_file_alignment
from pairsift.sources import feature_files
from pairsift.sources.tables import read_table


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text on whitespace into the tokens used for phrase matching."""
    texts = corpus.explode_sides(sentence_pairs(spark, data_dir), ["pair_id"])
    return texts.select(
        "pair_id", "side", tokens.whitespace_tokens("text").alias("tokens")
    )


def space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text on single spaces into the tokens used for pair sizes and word counts."""
    texts = corpus.explode_sides(sentence_pairs(spark, data_dir), ["pair_id"])
    return texts.select("pair_id", "side", tokens.space_tokens("text").alias("pieces"))


def seed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each seed line into the tokens used to build its n-grams."""
    return seed_lines(spark, data_dir).select(
        "line_no", tokens.seed_tokens("text").alias("pieces")
    )


def with_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each pair in tokens."""
    return corpus.with_size(sentence_pairs(spark, data_dir)).select("pair_id", "size")


def align_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all raw corpus lines by position within their files, regardless of language."""
    return alignment.align_lines(
        alignment.index_lines(raw_corpus_lines(spark, data_dir))
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the languages and source line count of each corpus that can be stored."""
    return alignment.corpus_stats(check_file_alignment(spark, data_dir))


def write_corpus(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the sentence pairs for later selections and read them back."""
    pairs = sentence_pairs(spark, data_dir)
    store = store_pairs(pairs, output_folder(spark, out), LANGUAGES, derive=())
    return store.read_corpus().select(
        "pair_id", "src_lang", "trg_lang", "src", "trg", "size"
    )


def parse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every phrase-table line into source and target phrases, without filtering."""
    return features.parse_features(read_table(spark, data_dir, "phrase_lines")).drop(
        "text"
    )


def write_ngrams(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the seed n-gram file and read it back as distinct features."""
    seed_ngrams = ngrams(seed_lines(spark, data_dir))
    path = feature_files.write_ngrams(seed_ngrams, output_folder(spark, out))
    return features.distinct_features(feature_files.read_features(spark, path))


def rank_in_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the matches of each seed feature, with no per-feature limit."""
    candidates = seed_candidates(spark, data_dir)
    ranked = candidates.features.describe(scoring.rank_in_feature(candidates))
    return ranked.select(*FEATURE, "pair_id", "size", "norm_len", "pos")


def collect_exponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's score and the decay exponents of the terms that sum to it."""
    return explanation.collect_exponents(
        seed_candidates(spark, data_dir), TRAINING_PAIRS
    )


def rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored pairs, including those beyond the training set budget."""
    ranked = scoring.rank_in_feature(seed_candidates(spark, data_dir), TRAINING_PAIRS)
    return scoring.top_scores(stage(scoring.score_pairs(ranked)), n=None).rows
