"""Test each built-in query against its reference SQL, or against brute force if it has none."""

import importlib.util
from collections import Counter

import pytest

from pairsift.cli import collect_queries
from pairsift.operators.estimates import feature_hit_estimates
from pairsift.operators.features import line_features
from pairsift.queries import common_sql, estimates, selections
from pairsift.queries.features_sql import hit_counts
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    run_sql,
    to_tuples,
)
from tests.samples import CORPUS, PHRASE_LINES, SEED, make_lines_df

QUERIES = collect_queries()


def get_query_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.fixture
def sample_dir():
    return data_folder("sf0.01")


@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_query_sql(name), awkward_dir
    )


@pytest.mark.parametrize(
    ("name", "leaders"),
    [
        ("select_documents", {64: 5.189098, 52: 4.449545, 188: 4.087848}),
        ("select_conversation_pairs", {0: 1.322621, 7: 0.936741, 8: 0.885038}),
    ],
)
def test_top_scores_match_known_values_on_smallest_sample(spark, name, leaders):
    top_rows = (
        QUERIES[name](spark, data_folder("sf0.001"))
        .orderBy("score", ascending=False)
        .take(3)
    )
    assert {row[0]: row.score for row in top_rows} == pytest.approx(leaders, abs=1e-6)


def test_greedy_selection_matches_brute_force(spark, awkward_dir):
    expected = brute_force.select_greedily(CORPUS, brute_force.seed_features(SEED), 100)
    assert_same_rows(
        selections.select_greedy_decay(spark, awkward_dir).collect(), expected
    )


def test_search_tie_order_matches_brute_force(spark, awkward_dir):
    features = brute_force.line_features(PHRASE_LINES)
    relevance = brute_force.tf_idf(CORPUS)
    expected = brute_force.select(CORPUS, features, 100_000, relevance=relevance)
    selection_df = selections.select_with_search_tie_order(spark, awkward_dir)
    assert_same_rows(selection_df.collect(), expected)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_ngram_estimates_are_within_five_percent(spark, data_dir):
    ngrams_sql = common_sql.ngrams(common_sql.sides(), common_sql.tokens("text"))
    sql = f"SELECT side, n, count(*), count(DISTINCT ngram) FROM {ngrams_sql} GROUP BY ALL"
    actual = sorted(estimates.approx_distinct_ngrams(spark, data_dir).collect())
    for estimate, exact in zip(
        actual, sorted(to_tuples(run_sql(sql, data_dir))), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate.n_distinct == pytest.approx(exact[3], rel=0.05)


def test_approx_frequent_ngrams_includes_all_frequent_and_excludes_rare(
    spark, data_dir
):
    texts = [
        src for (src,) in to_tuples(run_sql("SELECT src FROM sentence_pairs", data_dir))
    ]
    exact = Counter(
        g for src in texts for g in set(brute_force.ngrams(brute_force.tokens(src)))
    )
    actual = estimates.approx_frequent_ngrams(spark, data_dir).collect()
    assert {row.ngram for row in actual} >= {
        g for g in exact if exact[g] >= 0.005 * len(texts)
    }
    for ngram, n, n_pairs in actual:
        assert n == len(ngram.split(" "))
        assert n_pairs == exact[ngram] >= 0.004 * len(texts)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"SELECT DISTINCT run, id, norm_len FROM {common_sql.matches(common_sql.SEED_BY_SET)}"
    exact = to_tuples(run_sql(sql, data_dir))
    actual = estimates.approx_norm_len_quantiles(spark, data_dir).collect()
    assert len(actual) == 6 * len({run for run, _, _ in exact})
    for test_set, pct, n_candidates, quantile in actual:
        values = [value for run, _, value in exact if run == test_set]
        assert n_candidates == len(values) and quantile in values
        assert 100 * sum(value <= quantile for value in values) >= (pct - 0.5) * len(
            values
        )
        assert 100 * sum(value < quantile for value in values) <= (pct + 0.5) * len(
            values
        )


def test_hit_estimates_on_small_corpus_are_exact(spark, awkward_dir):
    exact = to_tuples(run_sql(hit_counts(common_sql.PHRASE_TABLE), awkward_dir))
    assert_same_rows(estimates.approx_feature_hits(spark, awkward_dir).collect(), exact)


def test_hit_estimates_on_sample_data_are_within_twenty_percent_and_keep_zeros(
    spark, sample_dir
):
    exact = to_tuples(run_sql(hit_counts(common_sql.PHRASE_TABLE), sample_dir))
    rows = estimates.approx_feature_hits(spark, sample_dir).collect()
    estimated_hits = {row[:2]: row.est_hits for row in rows}
    assert estimated_hits == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.2, abs=0
    )
    assert 0 in estimated_hits.values()


def test_hit_estimates_on_large_corpus_are_within_twenty_percent(spark):
    corpus = spark.range(1_000_000).selectExpr(
        "id AS pair_id", "concat('all w', id % 200, ' u', id) AS src", "'x' AS trg"
    )
    exact = {"all": 1_000_000, "absent": 0, **{f"w{i}": 5000 for i in range(200)}}
    exact |= {f"u{i}": 1 for i in range(0, 1_000_000, 50_000)}
    features = line_features(make_lines_df(spark, [f"{word} ||| x" for word in exact]))
    estimated_hits = dict(
        feature_hit_estimates(corpus, features).drop("trg_phrase").collect()
    )
    assert estimated_hits != exact
    assert estimated_hits == pytest.approx(exact, rel=0.2)


def test_approximate_selection_is_close_to_exact_selection(spark, data_dir):
    budget_sql = common_sql.FIVE_PERCENT_BUDGET
    scores_sql = common_sql.pair_scores(
        common_sql.ranked_matches(common_sql.matches(), budget_sql)
    )
    sql = f"SELECT id, score, {budget_sql} FROM {scores_sql} ORDER BY score DESC, id"
    exact = to_tuples(run_sql(sql, data_dir))
    top_ids = {pair_id for pair_id, _, _ in exact[: exact[0][2]]}
    exact_scores = {pair_id: score for pair_id, score, _ in exact}
    actual = dict(estimates.approx_selection(spark, data_dir).collect())
    assert len(actual) == len(top_ids)
    assert len(top_ids & set(actual)) >= 0.95 * len(top_ids)
    assert actual == pytest.approx(
        {pair_id: exact_scores[pair_id] for pair_id in actual}, abs=0.01
    )
