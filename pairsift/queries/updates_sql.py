"""DuckDB SQL that fully recomputes the results of :mod:`pairsift.queries.updates`."""

from pairsift.queries.common_sql import (
    SEED,
    SIZE,
    FIVE_PERCENT_BUDGET,
    matches,
    pieces,
    selected_pairs,
    sides,
)
from pairsift.queries.corpora_sql import postings

UPDATED_PAIRS = """(
    SELECT pair_id, pair_id AS id, origin, src, trg, NULL::BIGINT AS last_update_id
    FROM sentence_pairs ANTI JOIN pair_updates USING (pair_id)
    UNION ALL
    SELECT pair_id, pair_id, origin, src, trg, update_id FROM pair_updates
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY changed_at DESC, update_id DESC) = 1
            AND NOT deleted)"""

MERGE_PAIR_UPDATES = f"""
    SELECT pair_id, origin, src, trg, {SIZE} AS size, last_update_id FROM {UPDATED_PAIRS}"""

REFRESH_WORD_COUNTS = f"""
    SELECT side, word, count(*) FILTER (NOT is_new) AS old_freq,
           count(*) FILTER (is_new) AS new_freq
    FROM (SELECT side, is_new, unnest({pieces("text")}) AS word
          FROM (SELECT *, false AS is_new FROM {sides()}
                UNION ALL SELECT *, true FROM {sides(UPDATED_PAIRS)}))
    GROUP BY side, word"""

REFRESH_POSTINGS = postings(UPDATED_PAIRS)

RESELECT_AFTER_UPDATES = f"""
    WITH earlier AS {selected_pairs(matches(), FIVE_PERCENT_BUDGET)},
    later AS {selected_pairs(matches(SEED, UPDATED_PAIRS), FIVE_PERCENT_BUDGET)}
    SELECT id AS pair_id, earlier.score AS old_score, later.score AS new_score,
           CASE WHEN earlier.score IS NULL THEN 'entered'
                WHEN later.score IS NULL THEN 'left' ELSE 'stayed' END AS status
    FROM earlier FULL JOIN later USING (id)"""
