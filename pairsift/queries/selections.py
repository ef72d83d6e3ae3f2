"""Queries that select training data for the test sets using each selection strategy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairsift.functions.tokens import replace_with_spaces
from pairsift.jobs.growth import select_incrementally
from pairsift.jobs.requests import RequestRunner
from pairsift.operators.budgets import within_size_budget
from pairsift.operators.candidates import find_candidates
from pairsift.operators.corpus import (
    dialogue_corpus,
    document_corpus,
    orient_pairs,
    pair_size,
    with_languages,
)
from pairsift.operators.explanation import with_bilingual_count
from pairsift.operators.features import (
    FEATURE,
    drop_stop_features,
    seed_features,
    seed_features_by_order,
)
from pairsift.operators.greedy import select_greedily
from pairsift.operators.matching import FeatureSet, features_in_seed
from pairsift.operators.scoring import join_pair_texts
from pairsift.operators.selection import (
    Setting,
    best_pairs,
    select,
    select_per_group,
    sweep,
)
from pairsift.operators.statistics import most_frequent_words
from pairsift.plans.staging import stage
from pairsift.queries.common import (
    LANGUAGES,
    ONE_IN,
    TRAINING_PAIRS,
    file_features,
    output_folder,
    seed_candidates,
    seed_lines,
    sentence_pairs,
    setting_for_fraction,
)
from pairsift.sources.parallel_files import read_parallel_corpus
from pairsift.sources.tables import read_table
from pairsift.sources.training_files import read_selection, write_selection, write_sides


def select_for_seed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Select the pairs that best cover all test-set n-grams and write them in rank order."""
    return write_selection(_seed_selection(spark, data_dir), output_folder(spark, out))


def select_reverse_direction(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Select pairs for the reverse direction, using the reference translations as the seed."""
    corpus = with_languages(sentence_pairs(spark, data_dir), *LANGUAGES)
    seed = seed_lines(spark, data_dir).select(col("ref_text").alias("text"))
    selection = select(
        orient_pairs(corpus, *reversed(LANGUAGES)), seed_features(seed), TRAINING_PAIRS
    )
    return write_selection(selection, output_folder(spark, out))


def run_selection_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a training file for each valid request and report why the others were rejected."""
    runner = RequestRunner(
        sentence_pairs(spark, data_dir), seed_lines(spark, data_dir), LANGUAGES
    )
    return runner.run(
        read_table(spark, data_dir, "selection_requests"), output_folder(spark, out)
    )


def select_with_search_tie_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select pairs for the phrase table, breaking ties by TF-IDF search result order.

    This reproduces selections made with a full-text index of the pairs built in key order.
    """
    phrase_features = file_features(spark, data_dir, "phrase_lines")
    return select(
        sentence_pairs(spark, data_dir),
        phrase_features,
        TRAINING_PAIRS,
        tie_break="tf_idf",
    )


def select_with_relevance_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select pairs for the seed, breaking ties by the highest phrase density in the sentence."""
    return _seed_selection(spark, data_dir, tie_break="relevance").drop("rank")


def select_mixed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select pairs using both seed n-grams and the phrase-table entries that match the seed."""
    corpus = sentence_pairs(spark, data_dir)
    seed = seed_lines(spark, data_dir)
    phrase_features = features_in_seed(
        file_features(spark, data_dir, "phrase_lines"), seed
    )
    features = (
        seed_features(seed)
        .select(*FEATURE)
        .unionByName(phrase_features.select(*FEATURE))
    )
    candidates = find_candidates(corpus, FeatureSet.of(features))
    selected = with_bilingual_count(
        best_pairs(candidates, Setting(TRAINING_PAIRS)), candidates
    )
    return join_pair_texts(selected, corpus).select(
        "pair_id", "src", "trg", "n_bilingual", "score"
    )


def select_per_test_set(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Select and write a training set for each test set in a single pass over the corpus."""
    selections = _seed_selection(spark, data_dir, by=["test_set"])
    return write_selection(selections, output_folder(spark, out), by=["test_set"]).drop(
        "rank"
    )


def select_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 5% of each origin's pairs so that one large site cannot dominate the selection."""
    features = seed_features(seed_lines(spark, data_dir))
    selected = select_per_group(
        sentence_pairs(spark, data_dir), features, "origin", ONE_IN
    )
    return selected.select("origin", "pair_id", "score")


def select_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 100 documents that best cover the benchmark. Documents have no target side."""
    corpus = document_corpus(read_table(spark, data_dir, "documents"))
    features = FeatureSet.of(_benchmark_features(spark, data_dir))
    selected = best_pairs(
        find_candidates(corpus, features, key=["doc_id"]), Setting(100)
    )
    return selected.rows.select("doc_id", "score")


def select_conversation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 20 prompt-response pairs whose prompts best cover the benchmark."""
    corpus = stage(dialogue_corpus(read_table(spark, data_dir, "conversations"))).rows
    features = _benchmark_features(spark, data_dir)
    return select(corpus, features, 20, key=["conv_id", "turn"]).drop("rank")


def select_budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select training sets of five sizes for a learning curve, each matching a standalone run."""
    settings = [Setting(budget) for budget in (10, 100, 1_000, 10_000, 100_000)]
    selected = sweep(seed_candidates(spark, data_dir), settings)
    return selected.rows.select(col("budget").cast("int"), "pair_id", "score")


def select_decay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep four decay rates. Low values favour diversity; high values favour repeated features."""
    settings = [Setting(TRAINING_PAIRS, decay) for decay in (0.25, 0.5, 0.75, 0.9)]
    selected = sweep(seed_candidates(spark, data_dir), settings)
    return selected.rows.select("decay", "pair_id", "score")


def select_order_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the maximum seed n-gram order from 1 to 5 to measure the effect of longer n-grams."""
    features = seed_features_by_order(seed_lines(spark, data_dir), range(1, 6))
    feature_set = FeatureSet.of(features, by=["max_order"])
    candidates = find_candidates(sentence_pairs(spark, data_dir), feature_set)
    return best_pairs(candidates, Setting(TRAINING_PAIRS)).rows.drop("rank")


def select_with_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select pairs for the seed, excluding the 20 most frequent corpus words as unigrams."""
    corpus = sentence_pairs(spark, data_dir)
    stop_words = most_frequent_words(corpus.select(col("src").alias("text")), 20)
    features = drop_stop_features(
        seed_features(seed_lines(spark, data_dir)), stop_words
    )
    return select(corpus, features, TRAINING_PAIRS).drop("rank")


def select_within_token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-ranked pairs within a budget of 5% of the corpus's tokens."""
    total_tokens = (
        sentence_pairs(spark, data_dir).agg(F.sum(pair_size())).first()[0] or 0
    )
    selected = within_size_budget(
        seed_candidates(spark, data_dir), total_tokens // ONE_IN
    )
    return selected.select("pair_id", "size", "running_size", "score")


def select_greedy_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first 100 pairs with the classic greedy feature decay algorithm, as a baseline."""
    return select_greedily(seed_candidates(spark, data_dir), n_picks=100)


def select_in_rounds(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Select 1% of the corpus in each of five rounds, discounting features already covered."""
    setting = setting_for_fraction(sentence_pairs(spark, data_dir), one_in=100)
    return select_incrementally(
        seed_candidates(spark, data_dir), setting, 5, output_folder(spark, out)
    )


def export_selection_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the :func:`select_for_seed` result as a tab-separated file and read it back."""
    output_dir = output_folder(spark, out)
    select_for_seed(spark, data_dir, output_dir)
    return read_selection(spark, output_dir)


def export_selection_sides(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the seed selection as two line-aligned files, one per language, and read them back."""
    selection = stage(_seed_selection(spark, data_dir))
    paths = write_sides(selection, output_folder(spark, out), LANGUAGES)
    return read_parallel_corpus(spark, *paths).select("line_index", "src", "trg")


def _seed_selection(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    features = seed_features(seed_lines(spark, data_dir))
    return select(sentence_pairs(spark, data_dir), features, TRAINING_PAIRS, **options)


def _benchmark_features(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = read_table(spark, data_dir, "benchmark")
    return seed_features(texts.withColumn("text", replace_with_spaces("text", "\n")))
