"""Find the longest phrase of each seed line that occurs in a corpus.

Enumerating all phrases of a line would take cubic space. A phrase can only match if all of its
prefixes do, so each line tracks lower and upper bounds on its match length and the remaining
candidate start positions. Each pass over the corpus probes a few lengths within the bounds of
every unresolved line, and the next pass reads only the pairs that can still match.

Short phrases have by far the most hits, so they are searched only for lines with no longer match.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode_outer,
    expr,
    lit,
    min_by,
    sort_array,
)

from pairsift.functions.tokens import whitespace_tokens
from pairsift.operators.candidates import Candidates, explode_features, find_candidates
from pairsift.operators.corpus import PAIR_KEY
from pairsift.operators.features import as_features
from pairsift.operators.matching import FeatureSet
from pairsift.plans.joins import lookup, pick_rows, union_all
from pairsift.plans.staging import (
    evaluate_once,
    repartition_small_input,
    stage,
    stage_result,
)

# Minimum and maximum phrase length for each full corpus scan. These passes resolve most lines.
_FIRST_LENGTHS = ((5, 8), (3, 4), (1, 2))

# Later passes try up to 16 evenly spaced lengths.
_LATER_LENGTHS = """array_distinct(transform(
    sequence(1, 16), step -> n_tokens + int(ceil((at_most - n_tokens) * step / 16))))"""


def longest_matches(
    corpus: DataFrame, seed: DataFrame, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return the longest matching ``phrase`` per ``line_no``, preferring the earliest on ties.

    Also returns ``n_tokens``, ``start`` and ``n_hits``. The phrase and start are null for a line
    that shares no token with the corpus.
    """
    lines = evaluate_once(
        repartition_small_input(seed, "line_no"), tokens=whitespace_tokens("text")
    ).selectExpr(
        "line_no",
        "tokens",
        "0 AS n_tokens",
        "size(tokens) AS at_most",
        "transform(tokens, (token, i) -> i) AS starts",
        "0L AS n_hits",
    )
    resolved = []
    for min_length, max_length in _FIRST_LENGTHS:
        lengths_sql = f"filter(sequence({min_length}, {max_length}), n -> n <= at_most)"
        newly_resolved, lines = _search_lengths(corpus, lines, lengths_sql, key)
        resolved += newly_resolved
        if lines.isEmpty():
            break
    return union_all(resolved).selectExpr(
        "line_no",
        "n_tokens",
        "if(n_tokens > 0, starts[0], NULL) AS start",
        "if(n_tokens > 0, concat_ws(' ', slice(tokens, starts[0] + 1, n_tokens)), NULL) AS phrase",
        "n_hits",
    )


def _search_lengths(
    corpus: DataFrame, lines: DataFrame, lengths_sql: str, key: Sequence[str]
) -> tuple[list[DataFrame], DataFrame]:
    """Search from `lengths_sql`, returning the resolved lines and those needing shorter lengths."""
    spark = corpus.sparkSession
    can_extend = "n_tokens > 0 AND at_most > n_tokens"
    pass_results, pruned_corpus = [], None
    while True:
        lines = lines.withColumn("lengths", expr(lengths_sql))
        probes = _generate_phrases(lines)
        candidates = find_candidates(
            corpus, FeatureSet.of(as_features(probes, "src_phrase")), key
        )
        n_open = expr(f"count_if({can_extend})")
        narrowed = stage_result(
            spark, partial(_narrow_bounds, lines, probes, candidates), n_open=n_open
        )
        pass_results.append(narrowed.rows)
        tables_to_free = candidates.table, candidates.features.table, pruned_corpus
        if narrowed.facts["n_open"]:
            lines = narrowed.rows.where(can_extend)
            lengths_sql = _LATER_LENGTHS
            pruned_corpus = stage_result(
                spark, partial(_filter_candidate_pairs, corpus, candidates, lines)
            )
            corpus = pruned_corpus.rows
        for table in filter(None, tables_to_free):
            table.free()
        if not narrowed.facts["n_open"]:
            resolved = [df.where("at_most <= n_tokens") for df in pass_results]
            return resolved, pass_results[0].where("n_tokens = 0 AND at_most > 0")


def _generate_phrases(lines: DataFrame) -> DataFrame:
    """Generate each line's phrases for every valid combination of ``lengths`` and ``starts``."""
    phrase = expr("concat_ws(' ', slice(tokens, start + 1, n)) AS src_phrase")
    return (
        lines.withColumn("n", explode_outer("lengths"))
        .withColumn("start", explode_outer("starts"))
        .where("start + n <= size(tokens)")
        .select("line_no", "n", "start", phrase)
    )


def _narrow_bounds(
    lines: DataFrame, probes: DataFrame, holders: Candidates
) -> DataFrame:
    """Narrow each line's bounds to at least its longest match and below the next probed length."""
    counts = explode_features(holders.rows).groupBy("feature_id").count()
    matched_phrases = stage(
        holders.features.describe(counts).select("src_phrase", "count")
    )
    longest = (
        lookup(probes, matched_phrases, ["src_phrase"])
        .groupBy("line_no", "n")
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            min_by("count", "start").alias("hits"),
        )
        .groupBy("line_no")
        .agg(expr("max_by(struct(n, starts, hits), n) AS found"))
    )
    updated = lines.join(longest, "line_no", "left").withColumns(
        {
            "n_tokens": coalesce("found.n", "n_tokens"),
            "starts": coalesce("found.starts", "starts"),
            "n_hits": coalesce("found.hits", "n_hits"),
        }
    )
    # A match that is k tokens longer must contain k + 1 matches of the current length.
    upper_bound_sql = """least(at_most, array_min(filter(lengths, n -> n > n_tokens)) - 1,
                       if(n_tokens > 0, n_tokens + size(starts) - 1, NULL))"""
    return updated.withColumn("at_most", expr(upper_bound_sql)).drop("found", "lengths")


def _filter_candidate_pairs(
    corpus: DataFrame, holders: Candidates, lines: DataFrame
) -> DataFrame:
    """Filter the corpus to pairs that contain a current longest match of an unresolved line."""
    phrases = _generate_phrases(lines.withColumn("lengths", array("n_tokens"))).select(
        "src_phrase"
    )
    feature_ids = holders.features.rows.join(phrases.distinct(), "src_phrase").select(
        "feature_id"
    )
    matches = explode_features(holders.rows)
    key = list(holders.key)
    pairs = lookup(
        matches, holders.features.table.derived(feature_ids), ["feature_id"]
    ).select(*key)
    filtered = pick_rows(corpus, stage(pairs.distinct()), key)
    return filtered.select(*key, "src", lit("").alias("trg"))
