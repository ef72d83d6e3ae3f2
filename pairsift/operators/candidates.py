"""Candidates: the pairs that match at least one feature."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    size,
    xxhash64,
)

from pairsift.functions.decay import norm_len
from pairsift.operators.corpus import PAIR_KEY, pair_size
from pairsift.operators.matching import FeatureSet, occurrences, tokenise
from pairsift.operators.pooling import (
    POOLED_IDS,
    FeaturePool,
    explode_run_feature_ids,
    run_feature_ids,
)
from pairsift.operators.postings import posting_hits
from pairsift.plans.joins import pick_rows
from pairsift.plans.staging import (
    Staged,
    evaluate_once,
    measure,
    stage,
    stage_and_clean_shuffle,
)

_MATCH_COLUMNS = ("size", "feature_ids", "n_features", "norm_len")


@dataclass(frozen=True)
class Candidates:
    """The result of the single scan of the corpus text, and the input to all scoring.

    `table` has a row per pair and run: the columns `key` and `by`, ``size``, ``feature_ids``,
    ``n_features`` and ``norm_len``. Each value of `by` is an independent selection run.
    If `ties` names tie-breaker columns for a feature's matches, each match has its own row.
    """

    table: Staged
    features: FeatureSet
    key: tuple[str, ...]
    by: tuple[str, ...]
    ties: tuple[str, ...] = ()

    @property
    def rows(self) -> DataFrame:
        return self.table.rows

    @property
    def pair(self) -> list[str]:
        """The columns that identify a row."""
        return [*self.key, *self.by]

    @property
    def n_pairs(self) -> int:
        """An upper bound on the number of pairs, counting each once per run it appears in."""
        return round(self.table.facts["n_pairs"] or 0)

    def n_matches(self, cap: int | str | None = None) -> int:
        """Return an upper bound on the match count if each feature keeps `cap` matches per run."""
        n_matches = self.table.facts["n_matches"] or 0
        if isinstance(cap, int) and self.by == self.features.by:
            return min(n_matches, cap * self.features.table.n_rows)
        return n_matches

    def restricted_to(self, rows: DataFrame) -> "Candidates":
        """Return a copy of these candidates restricted to the subset `rows`."""
        return replace(self, table=self.table.derived(rows))

    def among(self, selected: Staged) -> DataFrame:
        """Return the rows of the pairs in `selected`, joined with its additional columns."""
        return pick_rows(self.rows, selected, self.pair)


def find_candidates(
    corpus: DataFrame,
    features: FeatureSet,
    key: Sequence[str] = PAIR_KEY,
    by: Sequence[str] = (),
) -> Candidates:
    """Match a corpus against features. Feature ids refer to the result's own `features`.

    :param by: columns that partition the corpus into independent selection runs.
    """
    # Compute sizes first, so that a pass that needs only one side does not shuffle both.
    texts = tokenise(ensure_size_column(corpus), key)
    pool = FeaturePool.of(features)
    search_features = pool.phrases if pool else features
    matches = occurrences(texts, search_features, key, keep=[*by, "size"])
    pairs = aggregate_pair_features(matches, [*key, *by, *search_features.by])
    if pool:
        return _stage_pooled_candidates(pairs, pool, pool.renumbered(features), key, by)
    return stage_candidates(pairs, features, key, by)


def _stage_pooled_candidates(
    pairs: DataFrame,
    pool: FeaturePool,
    features: FeatureSet,
    key: Sequence[str],
    by: Sequence[str],
) -> Candidates:
    """Stage each pair once for all runs. Per-run rows are derived on read."""
    staged = stage_and_clean_shuffle(
        pairs.sortWithinPartitions("norm_len", *key)
        .select(*key, *by, "size", col("feature_ids").alias(POOLED_IDS))
        .withColumn("_counts", pool.run_counts())
    )
    run_cols = (*by, *features.by)
    rows = pool.by_run(staged.rows, "_counts")
    rows = rows.withColumn("norm_len", norm_len("size", "n_features"))
    table = measure(rows, **_candidate_stats(run_cols, n_listed="n_features"))
    # Per-run ids take no more space than the pooled ids, so the size at most doubles.
    size_bounds = {"n_bytes": 2 * table.n_bytes, "widest_row": 2 * table.widest_row}
    rows = rows.withColumn("feature_ids", run_feature_ids())
    table = replace(table, rows=rows, folder=staged.folder, **size_bounds)
    return Candidates(table, features, tuple(key), run_cols)


def candidates_from_postings(
    corpus: DataFrame,
    postings: DataFrame,
    features: FeatureSet,
    key: Sequence[str] = PAIR_KEY,
    by: Sequence[str] = (),
) -> Candidates:
    """Like :func:`find_candidates`, but read only the pairs' stored ``size`` from the corpus."""
    join_keys = [*by, *key]
    hits = posting_hits(postings, features, join_keys).select(
        *join_keys, "feature_id", *features.by
    )
    feature_ids = collect_list("feature_id").alias("feature_ids")
    matches = stage(hits.groupBy(*join_keys, *features.by).agg(feature_ids))
    joined = pick_rows(
        ensure_size_column(corpus).select(*join_keys, "size"), matches, join_keys
    )
    n_features = size("feature_ids").cast("long")
    rows = joined.withColumns(
        {"n_features": n_features, "norm_len": norm_len("size", n_features)}
    )
    return stage_candidates(rows, features, key, by)


def stage_candidates(
    rows: DataFrame,
    features: FeatureSet,
    key: Sequence[str],
    by: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
) -> Candidates:
    """Sort candidate rows within partitions and stage them.

    Sorting one row per pair here makes the later sort of one row per match much faster.
    """
    run_cols = (*by, *features.by)
    table = stage_and_clean_shuffle(
        rows.sortWithinPartitions("norm_len", *tie_breakers, *key),
        **_candidate_stats(run_cols),
    )
    return Candidates(table, features, tuple(key), run_cols, tuple(tie_breakers))


def restore_candidates(
    rows: DataFrame, features: FeatureSet, key: Sequence[str] = PAIR_KEY
) -> Candidates:
    """Restore candidates from rows stored by an earlier match against the same features."""
    columns = [*key, *features.by, *_MATCH_COLUMNS]
    table = measure(rows.select(*columns), **_candidate_stats(features.by))
    return Candidates(table, features, tuple(key), features.by)


def _candidate_stats(
    run_cols: Sequence[str], n_listed: str = "size(feature_ids)"
) -> dict[str, Column]:
    """Return the aggregate expressions that a selection uses to plan its ranking depth."""
    return {
        "max_norm_len": F.max("norm_len"),
        "max_weight": expr("max(n_features / norm_len)"),
        "n_pairs": expr(f"sum({n_listed} / n_features)"),
        "n_matches": expr(f"sum({n_listed})"),
        "n_runs": approx_count_distinct(xxhash64(lit(0), *run_cols)),
    }


def ensure_size_column(corpus: DataFrame) -> DataFrame:
    """Add ``size`` if it is missing. Carrying it along with a pair's matches avoids a join."""
    return (
        corpus if "size" in corpus.columns else evaluate_once(corpus, size=pair_size())
    )


def aggregate_pair_features(matches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collect and count each pair's distinct features, and normalise the pair's size."""
    feature_ids = array_distinct(collect_list("feature_id"))
    n_features = size(feature_ids).cast("long")
    return matches.groupBy(*key, "size").agg(
        feature_ids.alias("feature_ids"),
        n_features.alias("n_features"),
        norm_len("size", n_features).alias("norm_len"),
    )


def explode_features(rows: DataFrame) -> DataFrame:
    """Explode candidate rows into one row per matched ``feature_id``, each with ``norm_len``."""
    if POOLED_IDS in rows.columns:
        matches = explode_run_feature_ids(rows.drop("feature_ids"))
    else:
        # The arrays are never empty, so explode_outer is equivalent and avoids an inferred filter.
        matches = rows.withColumn("feature_id", explode_outer("feature_ids")).drop(
            "feature_ids"
        )
    # Ids are never null, and marking the column non-nullable in the schema speeds up joins.
    return matches.withColumn("feature_id", coalesce("feature_id", lit(-1)))
