"""Feature pooling, so that features shared by several runs are searched for only once.

Test sets share their frequent phrases, which account for most hits. A pool deduplicates phrases
and gives each an id whose low bits are a bitmask of the runs that use it. Each hit is then a
single row, regardless of the number of runs.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode_outer,
    expr,
    get,
    getbit,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    size,
    transform,
)

from pairsift.operators.features import FEATURE
from pairsift.operators.matching import FeatureSet
from pairsift.plans.joins import null_safe_join
from pairsift.plans.staging import Staged, stage

POOLED_IDS = "_pooled"

# An id has 63 bits: 14 for the partition id, 33 for the row number and 16 for the run bitmask.
_MAX_RUNS = 16
_MAX_TASKS = 2**14


@dataclass(frozen=True)
class FeaturePool:
    """The distinct `phrases` of all `runs`. Each run has a zero-based index in ``_run``."""

    phrases: FeatureSet
    runs: Staged

    @classmethod
    def of(cls, features: FeatureSet) -> "FeaturePool | None":
        """Build a pool, or return None for fewer than two runs or too many for the bitmask."""
        if not features.by:
            return None
        runs = stage(features.rows.select(*features.by).distinct())
        if not 1 < runs.n_rows <= _MAX_RUNS:
            return None
        run_index = monotonically_increasing_id().cast("int")
        runs = stage(runs.rows.coalesce(1).withColumn("_run", run_index))
        base_id = shiftleft(monotonically_increasing_id(), _MAX_RUNS)
        phrases = (
            null_safe_join(features.rows, broadcast(runs.rows), features.by)
            .groupBy(*FEATURE)
            .agg(expr("bit_or(shiftleft(1L, _run)) AS _runs"))
            .coalesce(_MAX_TASKS)
            .select(*FEATURE, (base_id + col("_runs")).alias("feature_id"))
        )
        return cls(FeatureSet.of_numbered(phrases), runs)

    def renumbered(self, features: FeatureSet) -> FeatureSet:
        """Return the pooled `features` with their per-run feature ids."""
        phrase_runs = self._in_each_run(self.phrases.rows)
        run_features = _filter_run_features(phrase_runs).select(*features.rows.columns)
        return FeatureSet(features.table.derived(run_features), features.by)

    def run_counts(self) -> Column:
        """Return an array with the number of a row's ``_pooled`` ids that belong to each run."""
        predicates = (
            partial(_belongs_to_run, lit(run)) for run in range(self.runs.n_rows)
        )
        return array(
            *(size(F.filter(POOLED_IDS, predicate)) for predicate in predicates)
        )

    def by_run(self, pairs: DataFrame, counts_col: str) -> DataFrame:
        """Return one row per pair and matching run, with the match count in ``n_features``."""
        n_features = get(counts_col, "_run").cast("long")
        pair_runs = self._in_each_run(pairs).withColumn("n_features", n_features)
        return pair_runs.where("n_features > 0").drop(counts_col)

    def _in_each_run(self, df: DataFrame) -> DataFrame:
        return df.crossJoin(broadcast(self.runs.rows))


def run_feature_ids() -> Column:
    """Return the per-run feature ids for a row from :meth:`FeaturePool.by_run`."""
    return transform(
        F.filter(POOLED_IDS, partial(_belongs_to_run, col("_run"))),
        _unpooled_feature_id,
    )


def explode_run_feature_ids(df: DataFrame) -> DataFrame:
    """Return one row per ``feature_id`` in :func:`run_feature_ids`, without building the array."""
    exploded = df.withColumn("feature_id", explode_outer(POOLED_IDS))
    return _filter_run_features(exploded).drop(POOLED_IDS, "_run")


def _filter_run_features(df: DataFrame) -> DataFrame:
    pooled_id = col("feature_id")
    run_features = df.where(_belongs_to_run(col("_run"), pooled_id))
    return run_features.withColumn("feature_id", _unpooled_feature_id(pooled_id))


def _belongs_to_run(run: Column, pooled_id: Column) -> Column:
    return getbit(pooled_id, run).cast("boolean")


def _unpooled_feature_id(pooled_id: Column) -> Column:
    return shiftright(pooled_id, _MAX_RUNS) * _MAX_RUNS + col("_run")
