"""DuckDB reference queries for :mod:`pairsift.queries.evaluation`."""

from pairsift.queries.common_sql import (
    PAIRS,
    PHRASE_TABLE,
    SEED,
    SEED_BY_SET,
    FIVE_PERCENT_BUDGET,
    features,
    replicate_per_run,
    matches,
    ngrams,
    seed_phrases,
    selected_pairs,
    sides,
    tokens,
)
from pairsift.queries.features_sql import PHRASE_SOURCES

_CORPUS_NGRAMS = f"""(
    SELECT DISTINCT pair_id AS id, side, ngram FROM {ngrams(sides(), tokens("text"))})"""
_TEST_SIDES = """(
    SELECT line_no, test_set, unnest(['src', 'trg']) AS side, unnest([text, ref_text]) AS text
    FROM testset_lines)"""
_TEST_NGRAMS = ngrams(_TEST_SIDES, tokens("text"))
_TEST_SETS = "(SELECT DISTINCT test_set FROM testset_lines)"
_FIVE_PERCENT_SELECTION_BY_SET = selected_pairs(
    matches(SEED_BY_SET), FIVE_PERCENT_BUDGET
)

SELECTION_COVERAGE_CURVE = f"""
    WITH held AS (
        SELECT run AS test_set, side, ngram, min(rank) AS first_rank
        FROM {selected_pairs(matches(SEED_BY_SET))} JOIN {_CORPUS_NGRAMS} USING (id) GROUP BY ALL),
    points AS (
        FROM {_TEST_SETS}, unnest([100, 1000, 10000, 100000]) k(top_k),
             unnest(['src', 'trg']) s(side), unnest([1, 2, 3]) o(n))
    SELECT test_set, top_k, side, n, count(ngram) AS n_ngrams,
           count(*) FILTER (first_rank < top_k) AS n_covered,
           n_covered / nullif(n_ngrams, 0) AS coverage
    FROM points
    LEFT JOIN (SELECT DISTINCT test_set, side, n, ngram FROM {_TEST_NGRAMS})
        USING (test_set, side, n)
    LEFT JOIN held USING (test_set, side, ngram)
    GROUP BY test_set, top_k, side, n"""

UNCOVERED_SEED_FEATURES = f"""
    WITH found AS MATERIALIZED {matches()}
    SELECT src_phrase, trg_phrase, count(id) AS n_hits,
           first(id ORDER BY norm_len, id) AS best_pair_id
    FROM {SEED} LEFT JOIN found USING (src_phrase, trg_phrase)
    LEFT JOIN {selected_pairs("found", FIVE_PERCENT_BUDGET)} USING (id)
    GROUP BY src_phrase, trg_phrase HAVING count(rank) = 0"""

SEED_LINE_COVERAGE = f"""
    WITH held AS (
        SELECT ngram, count(rank) > 0 AS is_selected
        FROM {_CORPUS_NGRAMS} LEFT JOIN {selected_pairs(matches(), FIVE_PERCENT_BUDGET)} USING (id)
        WHERE side = 'src' GROUP BY ngram)
    SELECT line_no, test_set, count(ngram) AS n_ngrams, count(is_selected) AS n_in_corpus,
           count(*) FILTER (is_selected) AS n_in_selection
    FROM testset_lines
    LEFT JOIN (SELECT DISTINCT line_no, ngram FROM {_TEST_NGRAMS} WHERE side = 'src')
        USING (line_no)
    LEFT JOIN held USING (ngram)
    GROUP BY line_no, test_set"""

SELECTION_OVERLAP = f"""
    WITH sets AS MATERIALIZED (
        SELECT test_set, coalesce(list(id) FILTER (id IS NOT NULL), []) AS ids
        FROM {_TEST_SETS} LEFT JOIN {_FIVE_PERCENT_SELECTION_BY_SET} ON run = test_set GROUP BY test_set)
    SELECT a.test_set AS set_a, b.test_set AS set_b, len(a.ids) AS n_a, len(b.ids) AS n_b,
           len(list_intersect(a.ids, b.ids)) AS n_shared,
           n_shared / nullif(n_a + n_b - n_shared, 0) AS jaccard
    FROM sets a JOIN sets b ON a.test_set < b.test_set"""

MERGE_TEST_SET_SELECTIONS = f"""
    SELECT id AS pair_id, src, trg, count(*)::INT AS n_test_sets,
           first(run ORDER BY score DESC, run) AS best_test_set, max(score) AS best_score
    FROM {_FIVE_PERCENT_SELECTION_BY_SET} JOIN {PAIRS} USING (id) GROUP BY id, src, trg"""

SELECTION_ORIGIN_PROFILE = f"""
    WITH found AS MATERIALIZED {matches()}
    SELECT *, (n_selected / nullif(sum(n_selected) OVER (), 0))
              / (n_pairs / sum(n_pairs) OVER ()) AS lift
    FROM (SELECT origin, count(*) AS n_pairs,
                 count(*) FILTER (pair_id IN (SELECT id FROM found)) AS n_candidates,
                 count(rank) AS n_selected, coalesce(sum(size), 0)::BIGINT AS selected_size
          FROM sentence_pairs LEFT JOIN {selected_pairs("found", FIVE_PERCENT_BUDGET)} ON id = pair_id
          GROUP BY origin)"""

COMPARE_FEATURE_MODES = f"""
    WITH b AS {selected_pairs(matches(PHRASE_TABLE), FIVE_PERCENT_BUDGET)},
    s AS {selected_pairs(matches(PHRASE_SOURCES), FIVE_PERCENT_BUDGET)}
    SELECT id AS pair_id, b.score AS bilingual_score, s.score AS source_only_score,
           CASE WHEN s.score IS NULL THEN 'bilingual'
                WHEN b.score IS NULL THEN 'source_only' ELSE 'both' END AS selected_by
    FROM b FULL JOIN s USING (id)"""

# Double the budget until it covers the entire corpus.
_BUDGETS = """(
    SELECT (10 * 2 ** i)::BIGINT AS budget FROM range(40) doublings(i)
    WHERE i = 0 OR 5 * 2 ** i < (SELECT count(*) FROM sentence_pairs))"""

SMALLEST_COVERING_BUDGET = f"""
    WITH found AS MATERIALIZED (
        SELECT * EXCLUDE (run), run AS test_set, {{'name': run, 'n': budget}} AS run
        FROM {matches(SEED_BY_SET)}, {_BUDGETS}),
    covered AS (
        SELECT test_set, budget, src_phrase, trg_phrase, count(rank) > 0 AS is_covered
        FROM found LEFT JOIN {selected_pairs("found", "run.n")} USING (run, id) GROUP BY ALL),
    tries AS (
        SELECT test_set, budget, count(is_covered) AS n_reachable,
               count(*) FILTER (is_covered) AS n_covered,
               10 * n_covered >= 9 * n_reachable AS enough
        FROM (FROM {_TEST_SETS}, {_BUDGETS}) LEFT JOIN covered USING (test_set, budget)
        GROUP BY test_set, budget)
    FROM tries QUALIFY budget <= min(budget) FILTER (enough) OVER (PARTITION BY test_set)"""

_SEED_BY_HALF_AND_ORDER = features(
    f"(SELECT *, unnest(range(n, 4))::INT AS max_order FROM {seed_phrases()})",
    run="{'is_training': line_no % 2 = 0, 'max_order': max_order}",
)
_TUNING_RUNS = replicate_per_run(
    f"(SELECT *, run AS seed FROM {matches(_SEED_BY_HALF_AND_ORDER)})",
    "list_transform([0.25, 0.5, 0.75], lambda d: struct_insert(seed, decay := d::DOUBLE))",
)

TUNE_SELECTION_SETTINGS = f"""
    WITH wanted AS (
        SELECT DISTINCT line_no % 2 = 0 AS is_training, ngram
        FROM {_TEST_NGRAMS} WHERE side = 'trg' AND n = 2),
    held AS (
        SELECT DISTINCT run.*, ngram, true AS is_held
        FROM {selected_pairs(_TUNING_RUNS, FIVE_PERCENT_BUDGET, decay="run.decay")}
        JOIN {_CORPUS_NGRAMS} USING (id) WHERE side = 'trg'),
    rated AS (
        SELECT max_order, decay,
               coalesce(avg((is_held IS TRUE)::INT) FILTER (is_training), 0) AS train_coverage,
               coalesce(avg((is_held IS TRUE)::INT) FILTER (NOT is_training), 0) AS heldout
        FROM (FROM unnest([1, 2, 3]) o(max_order), unnest([0.25, 0.5, 0.75]::DOUBLE[]) d(decay))
        LEFT JOIN wanted ON true LEFT JOIN held USING (is_training, max_order, decay, ngram)
        GROUP BY max_order, decay)
    SELECT max_order, decay, train_coverage,
           row_number() OVER (ORDER BY train_coverage DESC, max_order, decay) = 1 AS chosen,
           CASE WHEN chosen OR max_order = 3 AND decay = 0.5 THEN heldout END AS heldout_coverage
    FROM rated"""
