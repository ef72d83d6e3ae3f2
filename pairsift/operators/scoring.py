"""Ranking, scoring and top-N selection of candidate pairs.

Each feature's matches are ranked by ascending ``norm_len``. A pair's position is a proxy for the
number of better pairs that already cover the feature, which avoids an iterative greedy selection.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairsift.functions.decay import DEFAULT_DECAY, aggregate_score
from pairsift.operators.candidates import Candidates, explode_features
from pairsift.operators.corpus import PAIR_KEY
from pairsift.plans.joins import pick_rows
from pairsift.plans.ranking import rank_rows
from pairsift.plans.staging import Staged, repartition_small_input, stage

# Largest N for which the top N rows are found with per-task heaps, merged in a single task.
_MAX_HEAP_ROWS = 1000


def rank_in_feature(candidates: Candidates, cap: int | str | None = None) -> DataFrame:
    """Return one row per match, with its zero-based rank within the feature in ``pos``.

    :param cap: maximum matches per feature, as a number or the name of a run column.
    """
    # feature_id already determines the features' run columns, so they are redundant as group keys.
    redundant_cols = set(candidates.features.by) - {cap}
    return rank_rows(
        candidates.table,
        ["norm_len", *candidates.ties, *candidates.key],
        by=[
            "feature_id",
            *(column for column in candidates.by if column not in redundant_cols),
        ],
        limit=cap,
        name="pos",
        expand=explode_features,
        largest_group=candidates.n_pairs,
        n_kept=candidates.n_matches(cap),
    )


def with_best_position(ranked: DataFrame, pair_cols: Sequence[str]) -> DataFrame:
    """Partition matches by pair and add each pair's minimum position as ``best_pos``.

    Each pair's matches come out sorted by position, which makes sums over them deterministic.
    """
    window = Window.partitionBy(*pair_cols).orderBy("pos")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.withColumn("best_pos", F.min("pos").over(running_window))


def sum_contributions(
    matches: DataFrame,
    pair_cols: Sequence[str],
    decay: float | str,
    *extra_aggs: Column
) -> DataFrame:
    """Aggregate :func:`with_best_position` output into a ``score`` and `extra_aggs` per pair."""
    score = aggregate_score("pos", "best_pos", "norm_len", decay).alias("score")
    return matches.groupBy(*pair_cols).agg(score, *extra_aggs)


def score_pairs(
    ranked: DataFrame, pair_cols: Sequence[str] = PAIR_KEY, decay: float = DEFAULT_DECAY
) -> DataFrame:
    """Compute each pair's ``score`` from its ``norm_len`` and the ``pos`` of its matches."""
    return sum_contributions(with_best_position(ranked, pair_cols), pair_cols, decay)


def selection_order(key: Sequence[str] = PAIR_KEY) -> list[Column | str]:
    """Return the sort order for a selection: score descending, then key ascending."""
    return [-col("score"), *key]


def top_scores(
    scores: Staged,
    n: int | str | None,
    key: Sequence[str] = PAIR_KEY,
    by: Sequence[str] = (),
) -> Staged:
    """Return the top `n` pairs per run, or all if `n` is None, with a zero-based ``rank``."""
    if not by and isinstance(n, int) and n <= min(_MAX_HEAP_ROWS, scores.n_rows):
        scores = scores.derived(
            scores.rows.orderBy(*selection_order(key)).limit(n), at_most=n
        )
    ranked = rank_rows(scores, selection_order(key), by=by, limit=n)
    selected = scores.derived(ranked, at_most=None if by else n)
    return selected if selected.is_small else stage(ranked)


def join_pair_texts(
    selected: Staged, corpus: DataFrame, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Join the selected pairs to their texts, which are not carried through ranking and scoring."""
    return pick_rows(
        repartition_small_input(corpus.select(*key, "src", "trg"), *key), selected, key
    )
