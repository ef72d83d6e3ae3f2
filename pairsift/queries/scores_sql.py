"""DuckDB SQL equivalents of the queries in :mod:`pairsift.queries.scores`."""

from pairsift.queries.common_sql import (
    top_n,
    features,
    matches,
    ranked_matches,
    pair_scores,
    seed_phrases,
)

CANDIDATE_PAIRS = (
    f"SELECT DISTINCT id AS pair_id, size, n_features, norm_len FROM {matches()}"
)

TOP_PAIRS_PER_FEATURE = f"""
    SELECT src_phrase, trg_phrase, pos, id AS pair_id, norm_len,
           round(pos - ln(norm_len) / ln(0.5::DOUBLE), 9) AS exponent
    FROM {ranked_matches(matches(), 100)}"""

_TOP_MATCHES_BY_LINE = f"""(
    SELECT line.run, id, size, norm_len, pos
    FROM {ranked_matches(matches(), 10)}
    JOIN {features(seed_phrases(), run="line_no")} line USING (src_phrase, trg_phrase))"""

TOP_PAIRS_PER_SEED_LINE = f"""
    SELECT run AS line_no, id AS pair_id, score FROM {top_n(pair_scores(_TOP_MATCHES_BY_LINE), 10)}"""

EXPLAIN_PAIR_SCORES = f"""
    WITH kept AS MATERIALIZED {ranked_matches(matches(), 100_000)}
    SELECT id AS pair_id, norm_len, list(pos::INT ORDER BY pos) AS positions,
           first(src_phrase ORDER BY pos, src_phrase) AS best_phrase, score
    FROM kept JOIN {pair_scores("kept")} USING (id)
    GROUP BY id, norm_len, score"""
