"""Incremental training set selection, where each step fills coverage gaps left by earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from pairsift.operators.candidates import Candidates, explode_features
from pairsift.operators.features import FEATURE
from pairsift.operators.selection import ListHeads, Setting, best_pairs
from pairsift.plans.scratch import scratch_scope
from pairsift.plans.staging import Staged, fingerprint, measure
from pairsift.sources.versions import VersionedTables

_SELECTION = "selection"


def select_incrementally(
    candidates: Candidates, setting: Setting, n_steps: int, out: str
) -> DataFrame:
    """Select from the remaining pairs `n_steps` times, returning ``round_no``, key and ``score``.

    Each completed step is checkpointed under `out`. Calling again with the same candidates and
    setting resumes from the checkpoint, to recover from an interruption or to add more steps.
    Raises ValueError if the candidates or setting differ from the checkpoint.
    """
    spark = candidates.rows.sparkSession
    key = candidates.key
    store = VersionedTables(spark, out)
    signature = f"{setting} and matches {_checksum(candidates)}"
    if store.notes.get("origin", signature) != signature:
        raise ValueError(
            f"{out} was started with {store.notes['origin']}, not {signature}"
        )
    steps = range(store.notes.get("steps", 0), n_steps)
    heads = ListHeads.of(candidates, setting, n_steps) if len(steps) > 1 else None
    for step in steps:
        with scratch_scope(spark):
            selected_keys = (
                measure(store.read(_SELECTION).select(*key)) if step else None
            )
            next_pairs = _select_next_pairs(candidates, selected_keys, setting, heads)
            step_no = lit(step + 1).alias("round_no")
            store.merge(_SELECTION, next_pairs.rows.select(step_no, *key, "score"))
        store.commit(origin=signature, steps=step + 1)
    if heads:
        heads.matches.free()
    return store.read(_SELECTION).where(col("round_no") <= n_steps)


def _checksum(candidates: Candidates) -> str:
    """Compute a checksum of the matches that is independent of feature ids.

    Matches are aggregated per feature first, to avoid joining every match to its phrases.
    """
    pairs_hash = bit_xor(xxhash64(*candidates.key, "size")).alias("pairs")
    feature_hashes = (
        explode_features(candidates.rows).groupBy("feature_id").agg(pairs_hash)
    )
    with_phrases = feature_hashes.join(
        candidates.features.table.join_side(), "feature_id"
    )
    return fingerprint(with_phrases.select(*FEATURE, "pairs"))


def _select_next_pairs(
    candidates: Candidates,
    selected_keys: Staged | None,
    setting: Setting,
    heads: ListHeads | None,
) -> Staged:
    """Return the best remaining pairs, ranking already selected pairs first for each feature."""
    remaining, offsets = candidates, None
    if selected_keys:
        counts = (
            explode_features(candidates.among(selected_keys))
            .groupBy("feature_id")
            .count()
        )
        offsets = candidates.features.table.derived(counts)
        unselected = candidates.rows.join(
            selected_keys.join_side(), list(candidates.key), "left_anti"
        )
        remaining = candidates.restricted_to(unselected)
    next_pairs = heads.best_pairs(selected_keys, offsets) if heads else None
    return next_pairs or best_pairs(remaining, setting, supplied=offsets)
