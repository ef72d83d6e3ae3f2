"""N-gram coverage of a test set by a corpus or a selection.

Coverage is measured on raw token n-grams, including punctuation, regardless of the features used
for selection.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline_outer,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    try_divide,
)

from pairsift.functions.tokens import whitespace_tokens
from pairsift.operators.candidates import Candidates, explode_features
from pairsift.operators.corpus import PAIR_KEY, SIDES, swap_sides
from pairsift.operators.features import FEATURE, as_features, distinct_features
from pairsift.operators.matching import FeatureSet, occurrences, tokenise
from pairsift.operators.ngrams import DEFAULT_MAX_ORDER, explode_ngrams
from pairsift.operators.scoring import join_pair_texts
from pairsift.plans.joins import lookup, union_all
from pairsift.plans.staging import (
    Staged,
    repartition_small_input,
    stage,
    stage_and_clean_shuffle,
)


def token_ngrams(
    lines: DataFrame, column: str, max_order: int = DEFAULT_MAX_ORDER
) -> DataFrame:
    """Return the token n-grams of a text column as features, with their order ``n``."""
    return as_features(
        explode_ngrams(lines, whitespace_tokens(column), max_order), "ngram"
    )


def coverage_curve(
    chosen: Staged,
    corpus: DataFrame,
    test_lines: DataFrame,
    sizes: Sequence[int],
    max_order: int = DEFAULT_MAX_ORDER,
    key: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Compute each test set's n-gram coverage by its ``top_k`` pairs, per side and order.

    :param chosen: the ``rank`` of the pairs selected for each ``test_set``.
    :param test_lines: ``test_set``, ``text`` and its translation ``ref_text``.
    """
    ranks = map_from_entries(collect_list(struct("test_set", "rank"))).alias("ranks")
    # Group by pair so that a pair selected for several test sets is searched only once.
    ranks_by_pair = stage(chosen.rows.groupBy(*key).agg(ranks))
    selected = stage_and_clean_shuffle(join_pair_texts(ranks_by_pair, corpus, key)).rows

    def find_first_ranks(side: str, pairs: DataFrame, column: str) -> DataFrame:
        ngrams = token_ngrams(repartition_small_input(test_lines), column, max_order)
        test_ngrams = stage(distinct_features(ngrams, by=["test_set", "n"])).rows
        first_ranks = (
            occurrences(
                tokenise(pairs, key), FeatureSet.of(test_ngrams), key, keep=["ranks"]
            )
            .selectExpr("src_phrase", "explode_outer(ranks) AS (test_set, rank)")
            .groupBy("src_phrase", "test_set")
            .agg(F.min("rank").alias("first_rank"))
        )
        ranked = test_ngrams.join(first_ranks, ["src_phrase", "test_set"], "left")
        return ranked.withColumn("side", lit(side))

    top_k = explode(lit(list(sizes)))
    group_keys = ["test_set", "top_k", "side", "n"]
    side_args = [("src", selected, "text"), ("trg", swap_sides(selected), "ref_text")]
    counts = (
        union_all([find_first_ranks(*args) for args in side_args])
        .withColumn("top_k", top_k)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_ngrams"),
            expr("count_if(first_rank < top_k) AS n_covered"),
        )
    )
    return (
        test_lines.select("test_set")
        .distinct()
        .withColumn("top_k", top_k)
        .withColumn("side", explode(lit(list(SIDES))))
        .withColumn("n", explode(sequence(lit(1), lit(max_order))))
        .join(counts, group_keys, "left")
        .fillna(0, ["n_ngrams", "n_covered"])
        .withColumn("coverage", try_divide("n_covered", "n_ngrams"))
    )


def line_coverage(
    chosen: Staged,
    corpus: DataFrame,
    seed: DataFrame,
    max_order: int = DEFAULT_MAX_ORDER,
    key: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Count each seed line's distinct n-grams: in total, in the corpus and in the selection."""
    line_ngrams = (
        token_ngrams(seed, "text", max_order).select("line_no", *FEATURE).distinct()
    )
    ranked_corpus = corpus.join(
        chosen.select(*key, "rank").join_side(), list(key), "left"
    )
    matched_ngrams = (
        occurrences(
            tokenise(ranked_corpus, key), FeatureSet.of(line_ngrams), key, keep=["rank"]
        )
        .groupBy("src_phrase")
        .agg(expr("bool_or(rank IS NOT NULL) AS is_selected"))
    )
    counts = (
        lookup(line_ngrams, stage(matched_ngrams), ["src_phrase"], "left")
        .groupBy("line_no")
        .agg(
            count("*").alias("n_ngrams"),
            count("is_selected").alias("n_in_corpus"),
            count_if("is_selected").alias("n_in_selection"),
        )
    )
    return seed.drop("text").join(counts, "line_no", "left").fillna(0, counts.columns)


def uncovered_features(candidates: Candidates, chosen: Staged) -> DataFrame:
    """Return the features that no selected pair matches, with their corpus-wide ``n_hits``.

    ``best_pair`` is the key of the matching pair with the lowest ``norm_len``, or null if none.
    """
    covered = explode_features(candidates.among(chosen)).select("feature_id").distinct()
    uncovered = stage(candidates.features.rows.join(covered, "feature_id", "left_anti"))
    best_pair = min_by(struct(*candidates.key), struct("norm_len", *candidates.key))
    hit_stats = (
        lookup(
            explode_features(candidates.rows),
            uncovered.select("feature_id"),
            ["feature_id"],
        )
        .groupBy("feature_id")
        .agg(count("*").alias("n_hits"), best_pair.alias("best_pair"))
    )
    return (
        uncovered.rows.join(hit_stats, "feature_id", "left")
        .fillna(0, ["n_hits"])
        .select(*candidates.features.by, *FEATURE, "n_hits", "best_pair")
    )


def translation_coverage(
    chosen: Staged,
    corpus: DataFrame,
    test_lines: DataFrame,
    by: Sequence[str],
    order: int = 2,
    key: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Compute the fraction of distinct ``ref_text`` n-grams found in each run's target texts.

    Runs with no matches are omitted.
    """
    ref_ngrams = FeatureSet.of(
        token_ngrams(test_lines, "ref_text", order).where(col("n") == order)
    )
    runs = chosen.rows.groupBy(*key).agg(collect_list(struct(*by)).alias("runs"))
    targets = tokenise(
        swap_sides(join_pair_texts(chosen.derived(runs), corpus, key)), key
    )
    coverage = count_distinct("feature_id") / max(ref_ngrams.table.n_rows, 1)
    return (
        occurrences(targets, ref_ngrams, key, keep=["runs"])
        .select("feature_id", inline_outer("runs"))
        .groupBy(*by)
        .agg(coverage.alias("coverage"))
    )
