"""DuckDB SQL equivalents of the queries in :mod:`pairsift.queries.selections`."""

from pairsift.queries.common_sql import (
    PAIRS,
    SEED,
    SEED_BY_SET,
    SIZE,
    SWAPPED_PAIRS,
    top_n,
    features,
    replicate_per_run,
    matches,
    pieces,
    ranked_matches,
    pair_scores,
    seed_phrases,
    selected_pairs,
    with_texts,
)
from pairsift.queries.features_sql import (
    FILTER_PHRASE_PAIRS_BY_SEED,
    with_match_positions,
)

SELECT_FOR_SEED = with_texts(selected_pairs(matches()), lead="rank,")

_TRANSLATED_SEED = seed_phrases(text="ref_text")

SELECT_REVERSE_DIRECTION = with_texts(
    selected_pairs(matches(features(_TRANSLATED_SEED), SWAPPED_PAIRS)),
    SWAPPED_PAIRS,
    lead="rank,",
)


def _request_selection(lang_from: str, phrases: str, corpus: str) -> str:
    request_matches = f"""(
        SELECT m.* EXCLUDE (run), {{'request_id': request_id, 'n': num_selected}} AS run
        FROM {matches(features(phrases, run="test_set"), corpus)} m
        JOIN checked ON m.run = test_set AND status = 'ok' AND lang_from = '{lang_from}')"""
    return with_texts(
        selected_pairs(request_matches, "run.n"),
        corpus,
        lead="run.request_id AS request_id,",
    )


RUN_SELECTION_REQUESTS = f"""
    WITH checked AS (
        SELECT *, CASE WHEN NOT coalesce(lang_from = 'qaa' AND lang_to = 'qab'
                                         OR lang_from = 'qab' AND lang_to = 'qaa', false)
                           THEN 'bad_language'
                       WHEN num_selected IS NULL OR num_selected < 0 THEN 'bad_size'
                       WHEN test_set IN (SELECT test_set FROM testset_lines) THEN 'ok'
                       ELSE 'unknown_test_set' END AS status
        FROM (SELECT * REPLACE (trim(lang_from, ' ') AS lang_from, trim(lang_to, ' ') AS lang_to)
              FROM selection_requests))
    SELECT request_id, status, pair_id, src, trg, score
    FROM checked
    LEFT JOIN ({_request_selection("qaa", seed_phrases(), PAIRS)}
               UNION ALL {_request_selection("qab", _TRANSLATED_SEED, SWAPPED_PAIRS)}) USING (request_id)"""

SELECT_WITH_RELEVANCE_TIES = with_texts(
    selected_pairs(with_match_positions(matches()), ties="relevance DESC, id")
)

_MIXED_FEATURES = (
    f"(FROM {SEED} UNION FROM {features(f'({FILTER_PHRASE_PAIRS_BY_SEED})')})"
)

SELECT_MIXED_FEATURES = f"""
    WITH found AS MATERIALIZED {matches(_MIXED_FEATURES)}
    SELECT id AS pair_id, src, trg, n_bilingual, score
    FROM {selected_pairs("found")} JOIN {PAIRS} USING (id)
    JOIN (SELECT id, count(*) FILTER (trg_phrase <> '') AS n_bilingual FROM found GROUP BY id)
        USING (id)"""

SELECT_PER_TEST_SET = with_texts(
    selected_pairs(matches(SEED_BY_SET)), lead="run AS test_set,"
)

_MATCHES_BY_ORIGIN = f"""(
    SELECT m.* EXCLUDE (run), site AS run
    FROM {matches()} m
    JOIN (SELECT pair_id AS id,
                 {{'origin': origin, 'n': (count(*) OVER (PARTITION BY origin) + 19) // 20}} AS site
          FROM sentence_pairs) USING (id))"""

SELECT_PER_ORIGIN = f"""
    SELECT run.origin AS origin, id AS pair_id, score
    FROM {selected_pairs(_MATCHES_BY_ORIGIN, "run.n")}"""

_BENCHMARK = features(seed_phrases("benchmark", "replace(text, chr(10), ' ')"))
_DOCUMENTS = """(
    SELECT doc_id AS id, replace(text, chr(10), ' ') AS src, NULL::VARCHAR AS trg FROM documents)"""

SELECT_DOCUMENTS = f"""
    SELECT id AS doc_id, score FROM {selected_pairs(matches(_BENCHMARK, _DOCUMENTS), 100)}"""

SELECT_CONVERSATION_PAIRS = f"""
    WITH turns AS (
        SELECT conv_id, turn, role, replace(min(text), chr(10), ' ') AS text
        FROM conversations WHERE text IS NOT NULL GROUP BY ALL),
    exchanges AS (
        SELECT {{'conv_id': u.conv_id, 'turn': u.turn}} AS id, u.text AS src, a.text AS trg
        FROM turns u JOIN turns a ON a.conv_id = u.conv_id AND a.turn = u.turn + 1
        WHERE u.role = 'user' AND a.role = 'assistant')
    SELECT id.conv_id AS conv_id, id.turn AS turn, src, trg, score
    FROM {selected_pairs(matches(_BENCHMARK, "exchanges"), 20)} JOIN exchanges USING (id)"""

SELECT_BUDGET_SWEEP = f"""
    SELECT run AS budget, id AS pair_id, score
    FROM {selected_pairs(replicate_per_run(matches(), "[10, 100, 1000, 10000, 100000]"), "run")}"""

SELECT_DECAY_SWEEP = f"""
    SELECT run::DOUBLE AS decay, id AS pair_id, score
    FROM {selected_pairs(replicate_per_run(matches(), "[0.25, 0.5, 0.75, 0.9]"), decay="run")}"""

_SEED_BY_ORDER = features(seed_phrases(max_order=5), run="unnest(range(n, 6))")

SELECT_ORDER_SWEEP = f"""
    SELECT run::INT AS max_order, id AS pair_id, score FROM {selected_pairs(matches(_SEED_BY_ORDER))}"""

_SEED_WITHOUT_STOP_WORDS = f"""(
    FROM {SEED} WHERE src_phrase NOT IN (
        SELECT word FROM (SELECT unnest({pieces("src")}) AS word FROM sentence_pairs)
        WHERE word <> '' GROUP BY word ORDER BY count(*) DESC, word LIMIT 20))"""

SELECT_WITH_STOP_LIST = with_texts(selected_pairs(matches(_SEED_WITHOUT_STOP_WORDS)))

SELECT_WITHIN_TOKEN_BUDGET = f"""
    SELECT id AS pair_id, size, sum(size) OVER (ORDER BY rank)::BIGINT AS running_size, score
    FROM {selected_pairs(matches(), "(SELECT count(*) FROM sentence_pairs)")}
    QUALIFY 20 * running_size <= (SELECT sum({SIZE}) FROM sentence_pairs)"""


def _selected_after_step(step: int) -> str:
    """Build the CTE of pairs selected in the first `step` rounds from the previous round's CTE."""
    budget = "(SELECT (count(*) + 99) // 100 FROM sentence_pairs)"
    previous_cte = f"taken_{step - 1}"
    discounted_matches = f"""(
        SELECT * REPLACE (pos + coalesce(supplied, 0) AS pos)
        FROM {ranked_matches(f"(FROM found ANTI JOIN {previous_cte} USING (id))", budget)}
        LEFT JOIN (SELECT src_phrase, trg_phrase, count(*) AS supplied
                   FROM found SEMI JOIN {previous_cte} USING (id) GROUP BY ALL)
            USING (src_phrase, trg_phrase))"""
    return f"""taken_{step} AS MATERIALIZED (
        FROM {previous_cte} UNION ALL SELECT {step}, id, score FROM {top_n(pair_scores(discounted_matches), budget)})"""


SELECT_IN_ROUNDS = f"""
    WITH found AS MATERIALIZED {matches()},
    taken_0 AS (SELECT 0 AS round_no, 0::BIGINT AS id, 0::DOUBLE AS score WHERE false),
    {", ".join(map(_selected_after_step, range(1, 6)))}
    SELECT round_no, id AS pair_id, score FROM taken_5"""

EXPORT_SELECTION_LINES = rf"""
    SELECT rank AS line_index, regexp_replace(coalesce(src, ''), '[\t\r\n]', ' ', 'g') AS src,
           regexp_replace(coalesce(trg, ''), '[\t\r\n]', ' ', 'g') AS trg, score
    FROM ({SELECT_FOR_SEED})"""

EXPORT_SELECTION_SIDES = rf"""
    SELECT row_number() OVER (ORDER BY pair_id) - 1 AS line_index,
           regexp_replace(coalesce(src, ''), '[\r\n]', ' ', 'g') AS src,
           regexp_replace(coalesce(trg, ''), '[\r\n]', ' ', 'g') AS trg
    FROM ({SELECT_FOR_SEED})"""
