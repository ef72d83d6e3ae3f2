"""Cheap estimates for sizing a selection before running it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from pairsift.functions.tokens import whitespace_tokens
from pairsift.operators.candidates import Candidates
from pairsift.operators.corpus import PAIR_KEY, SIDES, explode_sides
from pairsift.operators.features import FEATURE
from pairsift.operators.matching import FeatureSet, occurrences, tokenise
from pairsift.operators.ngrams import (
    DEFAULT_MAX_ORDER,
    explode_distinct_ngrams,
    explode_ngrams,
)
from pairsift.plans.staging import literal_table, repartition_small_input

# 2 ** 15 registers give a standard error of 0.6%.
_SKETCH_BITS = 15

# Number of counters in the frequency sketch. Also bounds the broadcast table of heavy hitters.
_N_COUNTERS = 2**16

# 2 ** 12 registers give a standard error of 1.6%, with exact counts up to a few hundred.
_HIT_SKETCH_BITS = 12


def distinct_ngram_estimates(
    corpus: DataFrame, max_order: int = DEFAULT_MAX_ORDER
) -> DataFrame:
    """Return the exact ``n_total`` and HyperLogLog ``n_distinct`` per ``side`` and order ``n``."""
    sketch = hll_sketch_agg(xxhash64("ngram"), _SKETCH_BITS)
    counts = (
        explode_ngrams(
            explode_sides(repartition_small_input(corpus)),
            whitespace_tokens("text"),
            max_order,
        )
        .groupBy("side", "n")
        .agg(
            count("*").alias("n_total"), hll_sketch_estimate(sketch).alias("n_distinct")
        )
    )
    groups = [{"side": side, "n": n} for side in SIDES for n in range(1, max_order + 1)]
    all_groups = literal_table(corpus.sparkSession, groups, "side: string, n: int").rows
    return all_groups.join(counts, ["side", "n"], "left").fillna(0)


def frequent_ngrams(
    corpus: DataFrame, min_share: float, max_order: int = DEFAULT_MAX_ORDER
) -> DataFrame:
    """Return the n-grams found in at least `min_share` of the source texts, with ``n_pairs``.

    The first pass builds a fixed-size sketch of hashed counters, which can only overestimate. The
    second counts only n-grams whose counter meets the threshold, so the long tail is not shuffled.
    """
    min_pairs = min_share * corpus.count()
    texts = repartition_small_input(corpus.select("src"))
    counter = pmod(F.hash("ngram"), lit(_N_COUNTERS)).alias("counter")
    sketch = (
        explode_ngrams(texts, whitespace_tokens("src"), max_order)
        .groupBy(counter)
        .count()
    )
    heavy_hitters = sketch.where(col("count") >= min_pairs).select("counter")
    return (
        explode_distinct_ngrams(texts, whitespace_tokens("src"), max_order)
        .select("ngram", "n", counter)
        .join(broadcast(heavy_hitters), "counter")
        .groupBy("ngram", "n")
        .agg(count("*").alias("n_pairs"))
        .where(col("n_pairs") >= min_pairs)
    )


def norm_len_quantiles(candidates: Candidates, percents: Sequence[int]) -> DataFrame:
    """Estimate the ``norm_len`` percentile per run and ``pct``, with at most 0.1% rank error."""
    quantiles = percentile_approx("norm_len", [pct / 100 for pct in percents], 1000)
    return (
        candidates.rows.groupBy(*candidates.by)
        .agg(count("*").alias("n_candidates"), quantiles.alias("norm_len"))
        .withColumn("pct", lit(list(percents)))
        .select(*candidates.by, "n_candidates", inline(arrays_zip("pct", "norm_len")))
    )


def feature_hit_estimates(
    corpus: DataFrame, features: DataFrame, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Estimate each feature's number of matching pairs (``est_hits``) with HyperLogLog.

    Tasks shuffle one sketch per feature instead of individual hits. Features with no hits get 0.
    """
    feature_set = FeatureSet.of(features)
    sketch = hll_sketch_agg(xxhash64(*key), _HIT_SKETCH_BITS)
    counts = (
        occurrences(tokenise(corpus, key), feature_set, key)
        .groupBy("feature_id")
        .agg(hll_sketch_estimate(sketch).alias("est_hits"))
    )
    feature_counts = feature_set.rows.join(counts, "feature_id", "left")
    return feature_counts.select(
        *FEATURE, coalesce("est_hits", lit(0)).alias("est_hits")
    )
