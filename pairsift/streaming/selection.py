"""Incrementally update a selection and its candidates as the corpus grows or changes.

A stream's features are persisted on its first run and reused on every restart.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairsift.operators.candidates import find_candidates, restore_candidates
from pairsift.operators.corpus import PAIR_KEY, SIDES
from pairsift.operators.matching import FeatureSet
from pairsift.operators.scoring import join_pair_texts, rank_in_feature
from pairsift.operators.selection import Setting, best_pairs, convergence_depth
from pairsift.operators.updates import latest_updates
from pairsift.plans.joins import pick_rows, union_all
from pairsift.plans.staging import Staged, stage
from pairsift.sources.versions import VersionedTables
from pairsift.streaming.sinks import commit_batches, stream_tables

_FEATURES = "features"
_CONTENDERS = "contenders"
_LEADERS = "leaders"
_SELECTION = "selection"
_CANDIDATES = "candidates"

# Headroom factor for the depth of the leaders table, since later pairs can lower the cutoff score.
_SPARE_DEPTH = 2


def track_selection(
    pairs: DataFrame,
    features: DataFrame,
    setting: Setting,
    out: str,
    interval: str | None = None,
) -> StreamingQuery:
    """After each batch, publish the exact selection over all pairs received so far.

    Each pair is matched once. New pairs can only push a match down its feature's ranking, so a pair
    ranked below some depth for all of its features stays below it. Two tables rely on this:
    ``contenders`` holds each feature's top matches up to the cap, and ``leaders`` only to the depth
    the last selection required, which shrinks as the corpus grows. Each batch is ranked together
    with ``leaders``, falling back to ``contenders`` only if the error bound cannot prove the
    result exact.
    """
    stored_tables = stream_tables(pairs.sparkSession, out)
    if setting.kept_matches > stored_tables.notes.get("cap", setting.kept_matches):
        raise ValueError(
            f"{out} has kept only {stored_tables.notes['cap']} matches of each feature"
        )
    feature_set = _stored_features(features, stored_tables)

    def process_batch(batch_df: DataFrame, tables: VersionedTables) -> None:
        new_pairs = stage(batch_df.select(*PAIR_KEY, *SIDES)).rows
        matches = find_candidates(new_pairs, feature_set).table
        incoming = stage(join_pair_texts(matches, new_pairs))
        weights = (tables.notes.get("max_weight", 0), matches.facts["max_weight"] or 0)
        tables.notes.update(cap=setting.kept_matches, max_weight=max(weights))
        _append_candidates(
            tables, _CONTENDERS, incoming, feature_set, setting.kept_matches
        )
        tables.replace(_SELECTION, _reselect(tables, incoming, feature_set, setting))

    return commit_batches(pairs, process_batch, out, interval)


def read_tracked_selection(spark: SparkSession, out: str) -> DataFrame:
    """Return the selection as of the last committed batch."""
    selection = stream_tables(spark, out).read(_SELECTION)
    return selection.select("rank", *PAIR_KEY, *SIDES, "score")


def track_candidates(
    corpus: DataFrame,
    updates: DataFrame,
    features: DataFrame,
    out: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the candidates of a corpus from updates that may be late or out of order.

    The streaming state holds the latest update for each updated pair. Only the pairs affected by a
    batch are rematched.
    """
    stored_tables = stream_tables(corpus.sparkSession, out)
    feature_set = _stored_features(features, stored_tables)
    if _CANDIDATES not in stored_tables:
        initial_df = find_candidates(corpus, feature_set).rows.drop("feature_ids")
        stored_tables.replace(_CANDIDATES, initial_df, PAIR_KEY)
        stored_tables.commit()

    def process_batch(batch_df: DataFrame, tables: VersionedTables) -> None:
        latest_df = stage(batch_df).rows
        matches = find_candidates(latest_df.where("NOT deleted"), feature_set).table
        # A pair that is no longer a candidate gets a tombstone of nulls that masks its stored row.
        upserts_df = latest_df.select(*PAIR_KEY).join(
            matches.join_side(), list(PAIR_KEY), "left"
        )
        tables.merge(_CANDIDATES, upserts_df, PAIR_KEY)

    return commit_batches(latest_updates(updates), process_batch, out, interval)


def read_tracked_candidates(spark: SparkSession, out: str) -> DataFrame:
    """Return the current candidates with their ``size``, ``n_features`` and ``norm_len``."""
    return stream_tables(spark, out).read(_CANDIDATES).where("n_features IS NOT NULL")


def _stored_features(features: DataFrame, tables: VersionedTables) -> FeatureSet:
    """Load the stored feature set, or create and persist it on the first run.

    Feature IDs are assigned only once because stored rows reference them.
    """
    if _FEATURES in tables:
        return FeatureSet.of_numbered(tables.read(_FEATURES))
    feature_set = FeatureSet.of(features)
    tables.replace(_FEATURES, feature_set.rows)
    tables.commit()
    return feature_set


def _reselect(
    tables: VersionedTables, incoming: Staged, features: FeatureSet, setting: Setting
) -> DataFrame:
    """Select from ``leaders`` if it is deep enough, else fall back to ``contenders``.

    The fallback also rebuilds ``leaders`` if the required depth, with headroom, is below the cap.
    """
    cap = setting.kept_matches
    max_weight = tables.notes["max_weight"]

    def select_from_table(name: str, depth: int) -> tuple[DataFrame, int]:
        """Return the selection at `depth` and the depth required to prove it exact."""
        candidates_df = tables.read(name)
        top_pairs = best_pairs(
            restore_candidates(candidates_df, features), replace(setting, cap=depth)
        )
        selected = stage(top_pairs.rows, lowest=F.min("score"))
        min_depth = cap
        if selected.n_rows == setting.budget > 0:
            min_depth = convergence_depth(
                selected.facts["lowest"], max_weight, setting.decay
            )
        return join_pair_texts(selected, candidates_df), min_depth

    depth = tables.notes.pop("leader_depth", cap)
    if depth < cap:
        _append_candidates(tables, _LEADERS, incoming, features, depth)
        selection, min_depth = select_from_table(_LEADERS, depth)
        if min_depth <= depth:
            tables.notes["leader_depth"] = min(depth, _SPARE_DEPTH * min_depth)
            return selection
    selection, min_depth = select_from_table(_CONTENDERS, cap)
    if _SPARE_DEPTH * min_depth < cap:
        tables.notes["leader_depth"] = _SPARE_DEPTH * min_depth
        _prune_candidates(
            tables,
            _LEADERS,
            tables.read(_CONTENDERS),
            features,
            _SPARE_DEPTH * min_depth,
        )
    return selection


def _append_candidates(
    tables: VersionedTables,
    name: str,
    incoming: Staged,
    features: FeatureSet,
    depth: int,
) -> None:
    """Append to a candidate table, pruning it whenever its row count has doubled."""
    n_rows, prune_threshold = tables.notes.get(name, (0, 2 * incoming.n_rows))
    if n_rows + incoming.n_rows <= prune_threshold:
        tables.merge(name, incoming.rows)
        tables.notes[name] = n_rows + incoming.n_rows, prune_threshold
    else:
        _prune_candidates(
            tables, name, union_all([tables.read(name), incoming.rows]), features, depth
        )


def _prune_candidates(
    tables: VersionedTables,
    name: str,
    rows: DataFrame,
    features: FeatureSet,
    depth: int,
) -> None:
    """Overwrite the table with the `rows` that rank in the top `depth` for any feature."""
    ranked_df = rank_in_feature(restore_candidates(rows, features), depth)
    top_keys = stage(ranked_df.select(*PAIR_KEY).distinct())
    tables.replace(name, pick_rows(rows, top_keys, PAIR_KEY))
    tables.notes[name] = top_keys.n_rows, 2 * top_keys.n_rows
