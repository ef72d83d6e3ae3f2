"""Classical feature decay: select the best pair, decay the weights of its features, and repeat.

Scores never increase between picks, so each Spark pass scores all pairs and collects a shortlist
of the top candidates to the driver. Picks from the shortlist are globally best as long as they
rank no lower than its initial last entry, which bounds every pair outside it. Once that no longer
holds, the next pass starts.
"""

import heapq
import math
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from pairsift.functions.decay import DEFAULT_DECAY, SCORE_DECIMALS, validate_decay
from pairsift.operators.candidates import Candidates, explode_features
from pairsift.operators.scoring import score_pairs
from pairsift.plans.joins import lookup, pick_rows
from pairsift.plans.ranking import rank_rows, running_total
from pairsift.plans.scratch import scratch_scope
from pairsift.plans.staging import Staged, literal_table, stage


@dataclass
class _SelectionState:
    """The picks so far, with pick counts per feature (`supplied`) and per pair group (`taken`)."""

    decay: float
    records: list[dict] = field(default_factory=list)
    supplied: Counter = field(default_factory=Counter)
    taken: Counter = field(default_factory=Counter)

    def standing(self, group: Row) -> tuple:
        """Return the group's sort key: descending score, then the key of its next pair."""
        counts = [self.supplied[feature_id] for feature_id in group.feature_ids]
        min_count = min(counts)
        total = math.fsum(self.decay ** (count - min_count) for count in counts)
        score = min_count * math.log(self.decay) + math.log(total / group["size"])
        return -round(score, SCORE_DECIMALS), group.pairs[self.taken[group.kind_id]]

    def take_from(
        self, shortlist: list[Row], is_exhaustive: bool, n_picks: int
    ) -> None:
        """Select from the shortlist until a pair outside it could rank higher."""
        heap = sorted(
            (self.standing(group), index) for index, group in enumerate(shortlist)
        )
        cutoff = heap[-1][0]
        while heap and len(self.records) < n_picks:
            cached_key, index = heapq.heappop(heap)
            if cached_key > cutoff and not is_exhaustive:
                return
            group = shortlist[index]
            if cached_key == self.standing(group):
                pick = {"pick_no": len(self.records) + 1, "score": 0.0 - cached_key[0]}
                self.records.append({**pick, "pair": cached_key[1].asDict()})
                self.supplied.update(group.feature_ids)
                self.taken[group.kind_id] += 1
            if self.taken[group.kind_id] < len(group.pairs):
                heapq.heappush(heap, (self.standing(group), index))


def select_greedily(
    candidates: Candidates,
    n_picks: int,
    decay: float = DEFAULT_DECAY,
    short_list_entries: int = 100_000,
) -> DataFrame:
    """Select up to `n_picks` pairs, returning ``pick_no``, the key and the ``score`` when picked.

    :param short_list_entries: maximum number of feature ids and keys in a shortlist. Bounds
        driver memory and does not affect the result.
    """
    validate_decay(decay)
    groups = _group_equivalent_pairs(candidates, n_picks)
    capacity = max(short_list_entries, groups.facts["most_entries"] or 0)
    state = _SelectionState(decay)
    while len(state.records) < min(n_picks, groups.facts["n_pairs"] or 0):
        with scratch_scope(groups.rows.sparkSession):
            scores = _score_remaining_groups(groups, state)
            order = [
                -col("score"),
                *(f"next_pair.{column}" for column in candidates.key),
            ]
            top_ids = running_total(scores, "n_entries", order, limit=capacity).select(
                "kind_id"
            )
            shortlist = pick_rows(
                groups.rows, scores.derived(top_ids, capacity), ["kind_id"]
            ).collect()
        state.take_from(shortlist, len(shortlist) == scores.n_rows, n_picks)
    pair_type = groups.rows.schema["pairs"].dataType.elementType.simpleString()
    schema = f"pick_no: int, pair: {pair_type}, score: double"
    table = literal_table(groups.rows.sparkSession, state.records, schema)
    return table.rows.select("pick_no", "pair.*", "score")


def _group_equivalent_pairs(candidates: Candidates, n_picks: int) -> Staged:
    """Group pairs with the same size and features so that duplicates cannot fill a shortlist.

    Pairs in a group always tie and are selected in key order, so only the first `n_picks` are kept.
    """
    group_keys = ["size", "feature_ids"]
    pairs = candidates.table.select(
        *candidates.key, "size", sort_array("feature_ids").alias("feature_ids")
    )
    groups = (
        rank_rows(pairs, candidates.key, by=group_keys, limit=n_picks)
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(struct(*candidates.key))).alias("pairs"))
        .withColumn("n_entries", size("feature_ids") + size("pairs"))
        .withColumn("kind_id", monotonically_increasing_id())
    )
    return stage(groups, most_entries=F.max("n_entries"), n_pairs=F.sum(size("pairs")))


def _score_remaining_groups(groups: Staged, state: _SelectionState) -> Staged:
    """Compute ``score`` and ``next_pair`` for every group that still has an unselected pair."""

    def with_count(df: DataFrame, column: str, counts: Counter) -> DataFrame:
        records = [{column: item, "count": count} for item, count in counts.items()]
        table = literal_table(df.sparkSession, records, f"{column}: long, count: int")
        return lookup(df, table, [column], "left").fillna(0, ["count"])

    remaining = (
        with_count(groups.rows, "kind_id", state.taken)
        .withColumn("next_pair", get("pairs", "count"))
        .where("next_pair IS NOT NULL")
        .drop("pairs", "count")
        .repartition("kind_id")
    )
    # Score with each feature's pick count as the position and the raw size as the length.
    matches = with_count(explode_features(remaining), "feature_id", state.supplied)
    ranked = matches.withColumnsRenamed({"count": "pos", "size": "norm_len"})
    return stage(
        score_pairs(ranked, ["kind_id", "next_pair", "n_entries"], state.decay)
    )
