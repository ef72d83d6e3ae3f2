"""Score breakdowns by feature, by pair and by seed line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, row_number, sort_array

from pairsift.functions.decay import (
    DEFAULT_DECAY,
    SCORE_DECIMALS,
    decay_exponent,
    log_sum_exp,
    to_natural_log,
)
from pairsift.operators.candidates import Candidates, explode_features
from pairsift.operators.features import FEATURE, distinct_features
from pairsift.operators.scoring import (
    selection_order,
    rank_in_feature,
    score_pairs,
    sum_contributions,
    with_best_position,
)
from pairsift.plans.joins import lookup
from pairsift.plans.staging import Staged, stage


def top_per_feature(
    candidates: Candidates, cap: int, decay: float = DEFAULT_DECAY
) -> DataFrame:
    """Return the top `cap` matches per feature, with their ``pos`` and decay ``exponent``."""
    exponent = F.round(decay_exponent("pos", "norm_len", decay), SCORE_DECIMALS).alias(
        "exponent"
    )
    ranked = candidates.features.describe(rank_in_feature(candidates, cap))
    return ranked.select(
        *candidates.by, *FEATURE, "pos", *candidates.key, "norm_len", exponent
    )


def explain_scores(
    candidates: Candidates, cap: int, decay: float = DEFAULT_DECAY
) -> DataFrame:
    """Return each retained pair's ``score``, ``positions`` and phrase with the lowest position."""
    ranked = candidates.features.describe(rank_in_feature(candidates, cap))
    breakdown = sum_contributions(
        with_best_position(ranked, candidates.pair),
        [*candidates.pair, "norm_len"],
        decay,
        expr("sort_array(collect_list(int(pos))) AS positions"),
        expr("min(if(pos = best_pos, src_phrase, NULL)) AS best_phrase"),
    )
    return breakdown.select(
        *candidates.pair, "norm_len", "positions", "best_phrase", "score"
    )


def collect_exponents(
    candidates: Candidates, cap: int, decay: float = DEFAULT_DECAY
) -> DataFrame:
    """Collect each retained pair's decay ``exponents`` and compute its log-sum-exp ``score``."""
    exponents = sort_array(collect_list(decay_exponent("pos", "norm_len", decay)))
    score = F.round(log_sum_exp(to_natural_log("exponents", decay)), SCORE_DECIMALS)
    pairs = rank_in_feature(candidates, cap).groupBy(*candidates.pair)
    return pairs.agg(exponents.alias("exponents")).withColumn("score", score)


def top_per_seed_line(
    candidates: Candidates,
    line_features: DataFrame,
    n: int,
    decay: float = DEFAULT_DECAY,
) -> DataFrame:
    """Return the top `n` pairs per seed line, scored on that line's features only.

    Each feature is capped at `n` matches, so a line joins to at most `n` pairs per feature.

    :param line_features: the candidates' features, each with the ``line_no`` it comes from.
    """
    top_matches = stage(top_per_feature(candidates, n).drop("exponent"))
    contributions = lookup(
        distinct_features(line_features, ["line_no"]), top_matches, FEATURE
    )
    scores = score_pairs(contributions, ["line_no", *candidates.key], decay)
    rank = row_number().over(
        Window.partitionBy("line_no").orderBy(*selection_order(candidates.key))
    )
    return scores.withColumn("place", rank).where(col("place") <= n).drop("place")


def with_bilingual_count(chosen: Staged, candidates: Candidates) -> Staged:
    """Add ``n_bilingual``, the number of a pair's features that have a target phrase."""
    pair_keys = candidates.pair
    chosen = stage(chosen.rows)
    bilingual = candidates.features.table.where("trg_phrase <> ''").select("feature_id")
    matches = explode_features(candidates.among(chosen.select(*pair_keys)))
    counts = (
        lookup(matches, bilingual, ["feature_id"])
        .groupBy(*pair_keys)
        .agg(count("*").alias("n_bilingual"))
    )
    return stage(chosen.rows.join(counts, pair_keys, "left").fillna(0, ["n_bilingual"]))
