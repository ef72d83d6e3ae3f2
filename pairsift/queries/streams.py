"""Streaming queries that run until all available input has been processed.

When rerun with the same output directory, a query reads only files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from pairsift.operators.selection import Setting
from pairsift.queries.common import (
    TRAINING_PAIRS,
    file_features,
    output_folder,
    sentence_pairs,
)
from pairsift.sources.tables import read_table, stream_table
from pairsift.streaming import hits, lines, selection


def stream_align_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join the source and target line streams, with no limit on the delay between them."""
    output_dir = output_folder(spark, out)
    lines.align_line_streams(
        *_read_line_streams(spark, data_dir), output_dir
    ).awaitTermination()
    return lines.read_aligned_lines(spark, output_dir)


def stream_word_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count words per language across all corpus lines received so far."""
    output_dir = output_folder(spark, out)
    corpus_files = read_table(spark, data_dir, "corpus_files")
    query = lines.count_streamed_words(
        *_read_line_streams(spark, data_dir), corpus_files, output_dir
    )
    query.awaitTermination()
    return lines.read_streamed_words(spark, output_dir)


def stream_seed_feature_hits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract features from the seed stream and count the corpus matches for each."""
    output_dir = output_folder(spark, out)
    seed = stream_table(spark, data_dir, "testset_lines")
    hits.track_seed_features(
        seed, sentence_pairs(spark, data_dir), output_dir
    ).awaitTermination()
    return hits.read_seed_features(spark, output_dir)


def stream_daily_feature_hits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count the pairs matching each feature in the n-gram file, grouped by date added."""
    output_dir = output_folder(spark, out)
    pairs = stream_table(spark, data_dir, "sentence_pairs")
    features = file_features(spark, data_dir, "ngram_lines")
    hits.track_daily_hits(pairs, features, output_dir).awaitTermination()
    return hits.read_daily_hits(spark, output_dir)


def stream_selection(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Select the training set for the n-gram file from all pairs received so far."""
    output_dir = output_folder(spark, out)
    pairs = stream_table(spark, data_dir, "sentence_pairs")
    features = file_features(spark, data_dir, "ngram_lines")
    selection.track_selection(
        pairs, features, Setting(TRAINING_PAIRS), output_dir
    ).awaitTermination()
    return selection.read_tracked_selection(spark, output_dir).drop("rank")


def stream_candidate_updates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the candidates for the n-gram file after applying all updates and deletes so far."""
    output_dir = output_folder(spark, out)
    updates = stream_table(spark, data_dir, "pair_updates")
    corpus = sentence_pairs(spark, data_dir)
    features = file_features(spark, data_dir, "ngram_lines")
    selection.track_candidates(corpus, updates, features, output_dir).awaitTermination()
    return selection.read_tracked_candidates(spark, output_dir)


def _read_line_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        stream_table(spark, data_dir, name) for name in ("source_lines", "target_lines")
    ]
