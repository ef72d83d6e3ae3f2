import io
import math
import random
from contextlib import redirect_stdout

import pytest

from pairsift import line_features, seed_features, select
from pairsift.jobs import tuning
from pairsift.jobs.growth import select_incrementally
from pairsift.jobs.requests import RequestRunner
from pairsift.operators import coverage, explanation, selection
from pairsift.operators.candidates import explode_features, find_candidates
from pairsift.operators.greedy import select_greedily
from pairsift.operators.matching import FeatureSet, occurrences
from pairsift.operators.selection import Setting, best_pairs, sweep
from pairsift.plans.limits import ROWS_PER_TASK, TASK_BYTES
from pairsift.plans.staging import stage
from pairsift.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import (
    CORPUS,
    PHRASE_LINES,
    SEED,
    make_corpus_df,
    make_df,
    make_lines_df,
)

SAMPLE_CORPUS = {
    0: ("the red fox", "el zorro rojo"),
    1: ("the red fox runs", "el zorro rojo corre"),
    2: ("a red car", "un coche rojo"),
    3: ("the dog sleeps .", "el perro duerme ."),
    4: ("Red wine , please", "vino tinto , por favor"),
    5: ("the red fox", "el zorro rojo"),
    6: ("red red rose", "rosa roja roja"),
}


def run(spark, corpus, lines, n, **options):
    """Run a selection and return the pair IDs in rank order and their approximate exp(score)."""
    features = line_features(make_lines_df(spark, lines))
    rows = sorted(
        select(make_corpus_df(spark, corpus), features, n, **options).collect()
    )
    return [row.pair_id for row in rows], pytest.approx(
        [math.exp(row.score) for row in rows]
    )


def build_candidates(spark, corpus, seed):
    features = FeatureSet.of(seed_features(make_lines_df(spark, seed)))
    return find_candidates(make_corpus_df(spark, corpus), features)


@pytest.fixture
def depths(monkeypatch):
    """Record the ranking depth (cap) of each rank_in_feature call, in call order."""
    recorded_depths = []
    rank_in_feature = selection.rank_in_feature

    def spy_rank_in_feature(candidates, cap):
        recorded_depths.append(cap)
        return rank_in_feature(candidates, cap)

    monkeypatch.setattr(selection, "rank_in_feature", spy_rank_in_feature)
    return recorded_depths


def test_ngram_selection_matches_hand_computed_scores(spark):
    ngrams = brute_force.ngrams("the red fox .".split())
    sums = [6, 3, 9 / 8, 1 / 48, 1 / 64, 1 / 96]
    assert run(spark, SAMPLE_CORPUS, ngrams, 100) == ([0, 5, 1, 2, 3, 6], sums)
    assert run(spark, SAMPLE_CORPUS, ngrams, 100, tie_break="relevance") == (
        [0, 5, 1, 6, 3, 2],
        sums,
    )


def test_mixed_selection_matches_hand_computed_scores(spark):
    lines = [
        "red ||| rojo",
        "red|||rojo",
        "red ||| roja",
        "red",
        "dog ||| gato",
        "dog |||",
    ]
    lines += ["the red fox ||| el zorro rojo ||| 0.7", ". ||| ."]
    sums = [3 / 2, 3 / 4, 17 / 48, 9 / 32, 1 / 8, 1 / 12]
    assert run(spark, SAMPLE_CORPUS, lines, 100) == ([0, 5, 6, 1, 3, 2], sums)


def test_smaller_selection_is_not_always_prefix_of_larger(spark):
    corpus = {
        **{i: (word, "x") for i, word in enumerate("abcd")},
        4: ("a b c d", "x x x x x"),
    }
    assert run(spark, corpus, list("abcd"), 1) == ([0], [1 / 2])
    assert run(spark, corpus, list("abcd"), 2) == ([4, 0], [8 / 9, 1 / 2])


def test_scores_stay_accurate_when_sum_underflows(spark):
    candidates = build_candidates(spark, dict.fromkeys(range(1200), ("a", "x")), ["a"])
    expected = [(i, -(i + 1) * math.log(2), i) for i in range(1200)]
    assert_same_rows(best_pairs(candidates, Setting(1200)).rows.collect(), expected)


@pytest.mark.parametrize(
    ("corpus", "lines", "n"),
    [({}, ["red"], 5), (SAMPLE_CORPUS, [], 5), (SAMPLE_CORPUS, ["red"], 0)],
)
def test_empty_input_or_zero_budget_returns_no_rows(spark, corpus, lines, n):
    assert run(spark, corpus, lines, n) == ([], [])


@pytest.mark.parametrize(
    "options",
    [{"n": -1}, {"cap": -1}, {"decay": 0}, {"decay": 1}, {"tie_break": "luck"}],
)
def test_rejects_invalid_settings(spark, options):
    with pytest.raises(ValueError):
        run(spark, SAMPLE_CORPUS, ["red"], **{"n": 5, **options})


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "options", [{"n": 12}, {"n": 1000}, {"n": 60, "cap": 4, "decay": 0.75}]
)
def test_selection_matches_brute_force(spark, options):
    selected_df = select(
        make_corpus_df(spark, CORPUS),
        seed_features(make_lines_df(spark, SEED)),
        **options,
    )
    expected = brute_force.select(CORPUS, brute_force.seed_features(SEED), **options)
    assert_same_rows(selected_df.collect(), expected)


@pytest.mark.parametrize(
    ("tie_break", "relevance"),
    [("relevance", brute_force.density), ("tf_idf", brute_force.tf_idf(CORPUS))],
)
def test_relevance_tie_break_matches_brute_force(spark, tie_break, relevance):
    features = line_features(make_lines_df(spark, PHRASE_LINES))
    selected_df = select(
        make_corpus_df(spark, CORPUS), features, 100, tie_break=tie_break
    )
    reference_features = brute_force.line_features(PHRASE_LINES)
    expected = brute_force.select(CORPUS, reference_features, 100, relevance=relevance)
    assert expected != brute_force.select(CORPUS, reference_features, 100)
    assert_same_rows(selected_df.collect(), expected)


def test_limiting_ranking_depth_preserves_scores(spark, depths):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    weights = [1 / (i + 1) for i in range(900)]
    corpus = {i: (" ".join(rng.choices(words, weights, k=3)), "x") for i in range(1800)}
    settings = [Setting(200), Setting(200, decay=0.25), Setting(5)]
    selected_rows = sweep(
        build_candidates(spark, corpus, words[:300]), settings
    ).rows.collect()
    assert len(depths) == 1 and depths[0] < 100
    reference_features = brute_force.seed_features(words[:300])
    expected = [
        (setting.budget, setting.decay, pair_id, score, rank)
        for setting in settings
        for rank, pair_id, _, _, score in brute_force.select(
            corpus, reference_features, setting.budget, decay=setting.decay
        )
    ]
    assert_same_rows(selected_rows, expected)


def test_ranking_depth_increases_when_initial_depth_is_insufficient(spark, depths):
    seed = ["a", *(f"unmatched{i}" for i in range(1000))]
    candidates = build_candidates(spark, dict.fromkeys(range(2000), ("a", "x")), seed)
    selected_rows = best_pairs(candidates, Setting(300)).rows.collect()
    assert len(depths) == 2
    assert_same_rows(
        selected_rows, [(i, -(i + 1) * math.log(2), i) for i in range(300)]
    )


@pytest.mark.parametrize(("n_picks", "short_list_entries"), [(25, 400), (200, 100_000)])
def test_greedy_selection_matches_brute_force(spark, n_picks, short_list_entries):
    candidates = build_candidates(spark, CORPUS, SEED)
    selected_df = select_greedily(
        candidates, n_picks, short_list_entries=short_list_entries
    )
    expected = brute_force.select_greedily(
        CORPUS, brute_force.seed_features(SEED), n_picks
    )
    assert_same_rows(selected_df.collect(), expected)


@pytest.fixture
def score_files(configure, monkeypatch):
    """Set a small task size and record each score table's file count (one file per task)."""
    file_counts, top_scores = [], selection.top_scores

    def spy_top_scores(scores, *args):
        file_counts.append(len(scores.rows.inputFiles()))
        return top_scores(scores, *args)

    configure(TASK_BYTES, 2000)
    monkeypatch.setattr(selection, "top_scores", spy_top_scores)
    return file_counts


def test_aggregation_task_count_scales_with_matches(spark, score_files):
    candidates = build_candidates(spark, dict.fromkeys(range(150), ("a", "x")), ["a"])
    expected = [(i, -(i + 1) * math.log(2), i) for i in range(150)]
    assert_same_rows(best_pairs(candidates, Setting(150)).rows.collect(), expected)
    assert score_files == [7]


def test_counts_bilingual_features_only_for_selected_pairs(spark, monkeypatch):
    lookup_dfs, lookup = [], explanation.lookup
    monkeypatch.setattr(
        explanation, "lookup", lambda *a: lookup_dfs.append(a[0]) or lookup(*a)
    )
    features = FeatureSet.of(line_features(make_lines_df(spark, ["red ||| rojo"])))
    candidates = find_candidates(make_corpus_df(spark, SAMPLE_CORPUS), features)
    selected = explanation.with_bilingual_count(
        best_pairs(candidates, Setting(1)), candidates
    )
    assert selected.rows.select("pair_id", "n_bilingual").collect() == [(0, 1)]
    assert lookup_dfs[0].count() == 1


def test_per_group_aggregation_task_count_scales_with_matches(spark, score_files):
    corpus = spark.range(150).selectExpr(
        "id AS pair_id", "id % 2 AS site", "'a' src", "'x' trg"
    )
    selected_df = selection.select_per_group(
        corpus, line_features(make_lines_df(spark, ["a"])), "site", 2
    )
    assert sorted(row.pair_id for row in selected_df.collect()) == list(range(76))
    assert score_files == [7]


def make_zipf_corpus():
    """Return a corpus with three Zipf-distributed words per source, and single-word seed lines."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(900)]
    weights = [1 / (i + 1) for i in range(900)]
    corpus = {i: (" ".join(rng.choices(words, weights, k=3)), "x") for i in range(1800)}
    return corpus, words[:300]


def test_budgets_exceeding_ranking_depth_are_scored_once(spark, monkeypatch):
    scores, top_scores = [], selection.top_scores
    monkeypatch.setattr(
        selection, "top_scores", lambda *a: scores.append(a[0]) or top_scores(*a)
    )
    corpus, seed = make_zipf_corpus()
    budgets = (5, 120, 160, 200)
    selected = sweep(
        build_candidates(spark, corpus, seed), [Setting(n) for n in budgets]
    )
    reference_features = brute_force.seed_features(seed)
    expected = [
        (n, 0.5, pair_id, score, rank)
        for n in budgets
        for rank, pair_id, _, _, score in brute_force.select(
            corpus, reference_features, n
        )
    ]
    assert_same_rows(selected.rows.collect(), expected)
    assert {row.budget for row in scores[0].rows.collect()} == {5, 200}


@pytest.mark.parametrize(("n_sets", "n_hits"), [(3, 3), (16, 3), (17, 35)])
def test_phrase_shared_across_test_sets_is_searched_once(
    spark, monkeypatch, n_sets, n_hits
):
    hit_dfs = []

    def spy_occurrences(*args, **kwargs):
        hit_dfs.append(occurrences(*args, **kwargs))
        return hit_dfs[-1]

    monkeypatch.setattr("pairsift.operators.candidates.occurrences", spy_occurrences)
    names = [None, *(f"set{i}" for i in range(1, n_sets))]
    lines = [(None, "b"), *((name, "a") for name in names)]
    seed = make_df(spark, lines, "test_set string, text string")
    corpus = make_corpus_df(spark, {1: ("a b", "x x"), 2: ("a", "x"), 3: ("c", "x")})
    candidates = find_candidates(
        corpus, FeatureSet.of(seed_features(seed), by=["test_set"])
    )
    matches = candidates.features.describe(explode_features(candidates.rows))
    expected = [(None, 1, "b", 2.0), *((name, 2, "a", 2.0) for name in names)]
    expected += [(name, 1, "a", 4.0 if name else 2.0) for name in names]
    rows = matches.select("test_set", "pair_id", "src_phrase", "norm_len").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert hit_dfs[0].count() == n_hits


def test_coverage_searches_once_for_ngram_shared_across_test_sets(spark, monkeypatch):
    hit_dfs = []

    def spy_occurrences(*args, **kwargs):
        hit_dfs.append(occurrences(*args, **kwargs))
        return hit_dfs[-1]

    monkeypatch.setattr(coverage, "occurrences", spy_occurrences)
    lines = [(name, "a", "x") for name in "pqr"]
    seed = make_df(spark, lines, "test_set string, text string, ref_text string")
    ranks = make_df(
        spark, [("p", 1, 0), ("q", 1, 1)], "test_set string, pair_id long, rank long"
    )
    corpus = make_corpus_df(spark, {1: ("a", "x"), 2: ("a", "x")})
    curve = coverage.coverage_curve(
        stage(ranks), corpus, seed, sizes=(1, 2), max_order=1
    )
    covered = curve.where("n_covered = 1").select("test_set", "top_k", "side").collect()
    points = [("p", 1), ("p", 2), ("q", 2)]
    assert_same_rows(
        covered, [(*point, side) for point in points for side in ("src", "trg")]
    )
    assert [hits.count() for hits in hit_dfs] == [1, 1]


def test_requests_rank_only_to_required_depth(spark, depths, tmp_path):
    corpus, words = make_zipf_corpus()
    seeds = {"wide": words, "narrow": words[:200]}
    texts = [(name, word) for name, seed in seeds.items() for word in seed]
    lines = make_df(
        spark, [(i, *t, None) for i, t in enumerate(texts)], SCHEMAS["testset_lines"]
    )
    requests = [(1, "wide", 200), (2, "wide", 150), (3, "narrow", 3)]
    rows = [(request_id, name, "qaa", "qab", n) for request_id, name, n in requests]
    runner = RequestRunner(make_corpus_df(spark, corpus), lines, ("qaa", "qab"))
    result_df = runner.run(
        make_df(spark, rows, SCHEMAS["selection_requests"]), str(tmp_path)
    )
    expected = [
        (request_id, "ok", *pair)
        for request_id, name, n in requests
        for _, *pair in brute_force.select(
            corpus, brute_force.seed_features(seeds[name]), n
        )
    ]
    assert_same_rows(result_df.collect(), expected)
    assert len(depths) == 1 and depths[0] < 100


def test_long_match_lists_are_pruned_without_null_safe_join(spark, configure, capsys):
    candidates = build_candidates(spark, dict.fromkeys(range(150), ("a", "x")), ["a"])
    configure(ROWS_PER_TASK, 100)
    ranked_df = selection.rank_in_feature(candidates, 3)
    ranked_df.explain()
    joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert joins and not any("isnull(" in join for join in joins)
    assert_same_rows(
        ranked_df.select("pair_id", "pos").collect(), [(0, 0), (1, 1), (2, 2)]
    )


def test_evaluate_grid_selects_only_for_requested_combinations(spark, monkeypatch):
    results = []
    monkeypatch.setattr(
        tuning, "sweep", lambda *a: results.append(sweep(*a)) or results[-1]
    )
    lines = make_df(
        spark, [(0, "s", "the red fox", "el zorro gris")], SCHEMAS["testset_lines"]
    )
    grid = [tuning.Tuning(1, 0.25), tuning.Tuning(3, 0.5)]
    assert tuning.evaluate_grid(
        make_corpus_df(spark, SAMPLE_CORPUS), lines, 2, grid
    ) == dict.fromkeys(grid, 0.5)
    assert {(row.max_order, row.decay) for row in results[0].rows.collect()} == {
        (1, 0.25),
        (3, 0.5),
    }


def test_incremental_selection_ranks_matches_once(spark, depths, tmp_path):
    candidates = build_candidates(spark, *make_zipf_corpus())
    single_run_rows = select_incrementally(
        candidates, Setting(120), 3, str(tmp_path / "at once")
    ).collect()
    assert len(depths) == 1
    for n_steps in (1, 2, 3):
        resumed_df = select_incrementally(
            candidates, Setting(120), n_steps, str(tmp_path / "singly")
        )
    assert len(single_run_rows) == 360 and sorted(single_run_rows) == sorted(
        resumed_df.collect()
    )


def test_incremental_selection_reranks_when_top_matches_are_exhausted(spark, tmp_path):
    seed = ["a", *(f"unmatched{i}" for i in range(1000))]
    candidates = build_candidates(spark, dict.fromkeys(range(1000), ("a", "x")), seed)
    rows = select_incrementally(candidates, Setting(100), 2, str(tmp_path)).collect()
    assert_same_rows(
        rows, [(i // 100 + 1, i, -(i + 1) * math.log(2)) for i in range(200)]
    )


def test_source_scan_does_not_shuffle_target_text(
    spark, configure, monkeypatch, tmp_path
):
    input_dfs = []

    def spy_occurrences(texts, *args, **kwargs):
        input_dfs.append(texts)
        return occurrences(texts, *args, **kwargs)

    monkeypatch.setattr("pairsift.operators.candidates.occurrences", spy_occurrences)
    make_corpus_df(spark, SAMPLE_CORPUS).coalesce(1).write.parquet(
        str(tmp_path / "pairs")
    )
    configure(TASK_BYTES, 20_000)
    features = FeatureSet.of(line_features(make_lines_df(spark, ["red ||| rojo"])))
    candidates = find_candidates(spark.read.parquet(str(tmp_path / "pairs")), features)
    sizes = candidates.rows.select("pair_id", "size").collect()
    assert_same_rows(sizes, [(0, 6), (1, 8), (2, 6), (5, 6)])
    with redirect_stdout(io.StringIO()) as plan:
        input_dfs[0].select("src_tokens").explain()
    shuffle_input = plan.getvalue().split("Exchange")[1].splitlines()[1]
    assert "src#" in shuffle_input and "trg#" not in shuffle_input


def test_pair_is_stored_once_across_test_sets(spark):
    lines = [("p", "a b"), ("q", "a"), ("r", "z")]
    seed = make_df(spark, lines, "test_set string, text string")
    features = FeatureSet.of(seed_features(seed), by=["test_set"])
    candidates = find_candidates(make_corpus_df(spark, {1: ("a b", "x")}), features)
    assert spark.read.parquet(f"{candidates.table.folder.path}/rows").count() == 1
    phrases = {
        row.feature_id: row.src_phrase for row in candidates.features.rows.collect()
    }
    actual = {
        (row.test_set, row.norm_len): sorted(map(phrases.get, row.feature_ids))
        for row in candidates.rows.collect()
    }
    assert actual == {("p", 1.0): ["a", "a b", "b"], ("q", 3.0): ["a"]}
