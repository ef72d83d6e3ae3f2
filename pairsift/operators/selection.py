"""Select the pairs that best cover a set of features."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, inline

from pairsift.functions.columns import nested_literal
from pairsift.functions.decay import DEFAULT_DECAY, validate_decay
from pairsift.operators.candidates import (
    Candidates,
    candidates_from_postings,
    find_candidates,
)
from pairsift.operators.corpus import PAIR_KEY
from pairsift.operators.matching import FeatureSet
from pairsift.operators.relevance import RELEVANCE_MEASURES, candidates_with_relevance
from pairsift.operators.scoring import (
    join_pair_texts,
    rank_in_feature,
    score_pairs,
    sum_contributions,
    top_scores,
    with_best_position,
)
from pairsift.plans.joins import lookup
from pairsift.plans.staging import (
    Staged,
    repartition_for_sort,
    literal_table,
    stage,
    stage_and_clean_shuffle,
)

# Relative precision of a double. Smaller relative contributions to a sum are lost to rounding.
EXACT = 2.0**-53

TIE_BREAKS = ("id", *RELEVANCE_MEASURES)

_RANKING_FIELDS = "budget: long, decay: double, cap: long, budgets: array<long>"


@dataclass(frozen=True)
class Setting:
    """Selection parameters: number of pairs, decay factor and maximum matches per feature.

    The cap defaults to the budget, so a small selection is not always a prefix of a larger one.
    """

    budget: int
    decay: float = DEFAULT_DECAY
    cap: int | None = None

    def __post_init__(self) -> None:
        validate_decay(self.decay)
        if min(self.budget, self.kept_matches) < 0:
            raise ValueError(
                f"cannot select or keep a negative number of pairs: {self}"
            )

    @property
    def kept_matches(self) -> int:
        return self.budget if self.cap is None else self.cap


# Settings shared by all runs, or keyed by the value of the single column that identifies a run.
Settings = Sequence[Setting] | Mapping[str | int, Sequence[Setting]]


@dataclass(frozen=True)
class Rankings:
    """Ranked pairs from which each setting of a sweep selects a prefix.

    Settings with identical scores share the ranking computed for their largest ``budget``.
    `served` lists the ``budgets`` of each ranking.
    """

    pairs: Staged
    served: Staged

    def for_each_budget(self, rows: DataFrame) -> DataFrame:
        """Explode each ranked row into one row per ``budget`` greater than its ``rank``."""
        join_keys = self.served.rows.drop("cap", "budgets").columns
        return (
            rows.join(broadcast(self.served.rows), join_keys)
            .withColumn("budget", explode("budgets"))
            .where("rank < budget")
            .select(*rows.columns)
        )


@dataclass(frozen=True)
class ListHeads:
    """The top `depth` matches per feature, ranked once and reused for successive selections.

    A selected pair moves to the front of its features' rankings, so other pairs can only move
    down. Matches beyond `depth` therefore remain negligible.
    """

    candidates: Candidates
    setting: Setting
    depth: int
    matches: Staged

    @classmethod
    def of(
        cls, candidates: Candidates, setting: Setting, n_steps: int
    ) -> "ListHeads | None":
        """Stage the top matches. Return None for multiple runs or if the depth reaches the cap."""
        total_setting = Setting(
            n_steps * setting.budget, setting.decay, setting.kept_matches
        )
        depth = _estimate_initial_depth(candidates, total_setting, EXACT)
        if candidates.by or depth >= setting.kept_matches:
            return None
        columns = ["feature_id", *candidates.key, "norm_len", "pos"]
        matches = stage_and_clean_shuffle(
            rank_in_feature(candidates, depth).select(*columns)
        )
        return cls(candidates, setting, depth, matches)

    def best_pairs(
        self, selected: Staged | None, supplied: Staged | None
    ) -> Staged | None:
        """Like :func:`best_pairs`, excluding `selected`. Return None if too few scores converge."""
        key = list(self.candidates.key)
        setting = self.setting
        ranked = self.matches.rows
        if selected:
            row_number = F.row_number().over(
                Window.partitionBy("feature_id").orderBy("pos")
            )
            remaining = ranked.join(selected.join_side(), key, "left_anti")
            ranked = (
                repartition_for_sort(remaining, self.matches.n_rows, "feature_id")
                .join(supplied.join_side(), "feature_id", "left")
                .fillna(0, ["count"])
                .where(col("count") < self.depth)
                .withColumn("pos", col("count") + row_number - 1)
                .where(col("pos") < self.depth)
            )
        ranked = repartition_for_sort(ranked, self.matches.n_rows, *key)
        margin = _log_score_margin(self.candidates.table.facts["max_weight"], EXACT)
        is_converged = col("score") >= margin + self.depth * math.log(setting.decay)
        scores = stage_and_clean_shuffle(
            score_pairs(ranked, key, setting.decay).where(is_converged)
        )
        return (
            top_scores(scores, setting.budget, key)
            if scores.n_rows >= setting.budget
            else None
        )


def select(
    corpus: DataFrame,
    features: DataFrame,
    n: int,
    *,
    cap: int | None = None,
    decay: float = DEFAULT_DECAY,
    tie_break: str = "id",
    key: Sequence[str] = PAIR_KEY,
    by: Sequence[str] = (),
    within: Sequence[str] = (),
    postings: DataFrame | None = None,
) -> DataFrame:
    """Select the `n` pairs that best cover the features.

    The output columns are `by`, ``rank``, `key`, ``src``, ``trg`` and ``score``. Pairs with
    identical texts are not deduplicated. Pairs with no matches are never selected.

    :param cap: maximum number of matches counted per feature. Defaults to `n`.
    :param decay: factor applied to a feature's weight for each better pair that contains it.
    :param tie_break: how to order a feature's tied matches: by ``id``, by the phrase's density
        in the sentence (``relevance``) or by its TF-IDF score (``tf_idf``).
    :param by: columns of `features` to group by. Each group gets its own selection.
    :param within: columns of `key` to group by. Each group is treated as a separate corpus.
    :param postings: positional index of the corpus, to search instead of its texts.
    """
    setting = Setting(n, decay, cap)
    if tie_break not in TIE_BREAKS:
        raise ValueError(f"tie_break must be one of {TIE_BREAKS}, not {tie_break!r}")
    if tie_break != "id" and (within or postings is not None):
        raise ValueError("ties by relevance need the texts of one whole corpus")
    feature_set = FeatureSet.of(features, by)
    local_key = [column for column in key if column not in within]
    if tie_break != "id":
        candidates = candidates_with_relevance(corpus, feature_set, tie_break, key)
    elif postings is not None:
        candidates = candidates_from_postings(
            corpus, postings, feature_set, local_key, within
        )
    else:
        candidates = find_candidates(corpus, feature_set, local_key, within)
    selected = best_pairs(candidates, setting)
    return join_pair_texts(selected, corpus, key).select(
        *by, "rank", *key, "src", "trg", "score"
    )


def best_pairs(
    candidates: Candidates,
    setting: Setting,
    tolerance: float = EXACT,
    supplied: Staged | None = None,
) -> Staged:
    """Return the key, ``score`` and ``rank`` of the pairs selected for each run.

    :param tolerance: maximum allowed underestimate of a score. Higher values are cheaper.
    :param supplied: the ``count`` of previously selected pairs containing each ``feature_id``.
        These pairs rank ahead of all candidates for that feature.
    """
    scores, _ = _compute_top_scores(candidates, [setting], tolerance, supplied)
    scores = scores.select(*candidates.by, *candidates.key, "score")
    return top_scores(scores, setting.budget, candidates.key, candidates.by)


def sweep(candidates: Candidates, settings: Settings) -> Staged:
    """Compute :func:`best_pairs` for each ``budget`` and ``decay``, ranking matches only once."""
    rankings = shared_rankings(candidates, settings)
    if rankings.served.n_rows == sum(map(len, _setting_lists(settings))):
        return rankings.pairs
    return stage(rankings.for_each_budget(rankings.pairs.rows))


def shared_rankings(candidates: Candidates, settings: Settings) -> Rankings:
    """Return the selections of a :func:`sweep`, omitting those that are prefixes of larger ones."""
    if any(
        len({(s.budget, s.decay) for s in group}) < len(group)
        for group in _setting_lists(settings)
    ):
        raise ValueError("the settings of a sweep must differ in budget or decay")
    run_cols = [*candidates.by, "budget", "decay"]
    scores, depth = _compute_top_scores(candidates, settings, EXACT)
    scores = scores.select(*run_cols, *candidates.key, "score")
    ranking_table = _ranking_table(candidates, settings, depth)
    return Rankings(
        top_scores(scores, "budget", candidates.key, run_cols), ranking_table
    )


def select_per_group(
    corpus: DataFrame,
    features: DataFrame,
    group_col: str,
    one_in: int,
    *,
    decay: float = DEFAULT_DECAY,
    key: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Select ``ceil(group size / one_in)`` pairs per group, treating each as a separate corpus.

    This prevents a large group, such as one site, from dominating. Nulls form their own group.
    """
    validate_decay(decay)
    quota = expr(f"(count(1) + {one_in - 1}) DIV {one_in} AS quota")
    with_quota = lookup(
        corpus, stage(corpus.groupBy(group_col).agg(quota)), [group_col], null_safe=True
    )
    candidates = find_candidates(
        with_quota, FeatureSet.of(features), key, by=["quota", group_col]
    )
    ranked = rank_in_feature(candidates, "quota")
    ranked = repartition_for_sort(ranked, candidates.n_matches(), *candidates.pair)
    scores = stage(score_pairs(ranked, candidates.pair, decay))
    return top_scores(scores, "quota", key, candidates.by).rows.drop("quota")


def _compute_top_scores(
    candidates: Candidates,
    settings: Settings,
    tolerance: float,
    supplied: Staged | None = None,
) -> tuple[Staged, int]:
    """Return scores for at least the pairs that each setting selects, and the depth used.

    Contributions decay so quickly that the top scores rarely depend on more than the first
    hundred matches per feature. Matches are therefore initially ranked to a limited *depth*.
    Deeper matches add at most ``max_weight * decay ** depth`` to a pair's sum, so a sum has
    *converged* when this bound is negligible relative to it. If a run has too few converged
    scores to fill its budget, the depth is increased, up to the cap.
    """
    all_settings = [setting for group in _setting_lists(settings) for setting in group]
    max_depth = max(setting.kept_matches for setting in all_settings)
    margin = _log_score_margin(candidates.table.facts["max_weight"], tolerance)
    depth = max(
        _estimate_initial_depth(candidates, setting, tolerance)
        for setting in all_settings
    )
    while True:
        scores = _scores_to_depth(candidates, settings, depth, supplied)
        is_converged = f"cap <= {depth} OR score >= {margin} + {depth} * ln(decay)"
        unconverged_runs = (
            scores.rows.where(f"cap > {depth}")
            .groupBy(*candidates.by, "budget", "decay")
            .agg(expr(f"count_if({is_converged}) AS n_settled"))
            .where("n_settled < budget")
        )
        if depth == max_depth or unconverged_runs.isEmpty():
            return scores.where(is_converged), depth
        scores.free()
        depth = min(8 * depth, max_depth)


def convergence_depth(score: float, max_weight: float, decay: float) -> int:
    """Return the depth beyond which matches cannot affect a score of at least `score`."""
    return max(
        math.ceil((_log_score_margin(max_weight, EXACT) - score) / -math.log(decay)), 1
    )


def _log_score_margin(max_weight: float | None, tolerance: float) -> float:
    return math.log((max_weight or 1) / tolerance)


def _estimate_initial_depth(
    candidates: Candidates, setting: Setting, tolerance: float
) -> int:
    """Estimate the depth needed to fill the budget, plus headroom for the scores to converge.

    An exact selection of a large fraction of the candidates starts at its cap, which does not
    affect the result.
    """
    table = candidates.table
    total_budget = setting.budget * table.facts["n_runs"]
    if not table.n_rows or (
        tolerance <= EXACT and 4 * total_budget >= candidates.n_pairs
    ):
        return setting.kept_matches
    margin = _log_score_margin(table.facts["max_weight"], tolerance)
    base_depth = 1 + 32 * total_budget / candidates.features.table.n_rows
    headroom = max(0.0, margin + math.log(table.facts["max_norm_len"])) / -math.log(
        setting.decay
    )
    return min(math.ceil(base_depth + headroom), setting.kept_matches)


def _scores_to_depth(
    candidates: Candidates, settings: Settings, depth: int, supplied: Staged | None
) -> Staged:
    """Score the pairs in each ranking using the top `depth` matches per feature."""
    ranked = _rank_to_depth(candidates, settings, depth).selectExpr(
        "*", "pos AS own_pos"
    )
    if supplied:
        ranked = lookup(ranked, supplied, ["feature_id"], "left")
        ranked = ranked.withColumn("pos", expr("own_pos + coalesce(count, 0)"))
    ranked = repartition_for_sort(ranked, candidates.n_matches(depth), *candidates.pair)
    matches = with_best_position(ranked, candidates.pair)
    if isinstance(settings, Mapping):
        rankings = _ranking_table(candidates, settings, depth).rows
        matches = matches.join(broadcast(rankings), list(candidates.by))
    else:
        rankings_array = nested_literal(
            _distinct_rankings(settings, depth), f"array<struct<{_RANKING_FIELDS}>>"
        )
        matches = matches.select("*", inline(rankings_array))
    group_cols = [*candidates.pair, "budget", "decay", "cap"]
    return stage_and_clean_shuffle(
        sum_contributions(matches.where("own_pos < cap"), group_cols, "decay")
    )


def _rank_to_depth(candidates: Candidates, settings: Settings, depth: int) -> DataFrame:
    """Rank matches up to `depth`, or up to each run's own cap if `depth` is the largest cap."""
    caps = [
        max(setting.kept_matches for setting in group)
        for group in _setting_lists(settings)
    ]
    if not min(caps) < depth == max(caps):
        return rank_in_feature(candidates, depth)
    (run_col,) = candidates.by
    records = [
        {run_col: run_id, "_cap": cap}
        for run_id, cap in zip(settings, caps, strict=True)
    ]
    schema = f"{candidates.rows.schema[run_col].simpleString()}, _cap: long"
    run_caps = literal_table(candidates.rows.sparkSession, records, schema)
    with_cap = lookup(candidates.rows, run_caps, [run_col])
    capped = replace(candidates.restricted_to(with_cap), by=(run_col, "_cap"))
    return rank_in_feature(capped, "_cap").drop("_cap")


def _setting_lists(settings: Settings) -> list[Sequence[Setting]]:
    return list(settings.values()) if isinstance(settings, Mapping) else [settings]


def _ranking_table(candidates: Candidates, settings: Settings, depth: int) -> Staged:
    spark = candidates.rows.sparkSession
    if not isinstance(settings, Mapping):
        return literal_table(
            spark, _distinct_rankings(settings, depth), _RANKING_FIELDS
        )
    (run_col,) = candidates.by
    records = [
        {run_col: run_id, **ranking}
        for run_id, run_settings in settings.items()
        for ranking in _distinct_rankings(run_settings, depth)
    ]
    run_field = candidates.rows.schema[run_col].simpleString()
    return literal_table(spark, records, f"{run_field}, {_RANKING_FIELDS}")


def _distinct_rankings(settings: Sequence[Setting], depth: int) -> list[dict]:
    """Group settings that produce identical scores. All caps above `depth` are equivalent."""
    budget_groups = defaultdict(list)
    for setting in settings:
        budget_groups[setting.decay, min(setting.kept_matches, depth + 1)].append(
            setting.budget
        )
    return [
        {"budget": max(budgets), "decay": decay, "cap": cap, "budgets": budgets}
        for (decay, cap), budgets in budget_groups.items()
    ]
