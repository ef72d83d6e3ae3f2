import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf
from pairsift.operators import matching, postings
from pairsift.operators.estimates import feature_hit_estimates
from pairsift.operators.features import FEATURE, line_features
from pairsift.operators.longest import longest_matches
from pairsift.operators.matching import FeatureSet, occurrences, tokenise
from pairsift.operators.postings import search_postings, term_postings
from pairsift.plans.limits import BROADCAST_BYTES, TASK_BYTES
from pairsift.plans.staging import stage
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import (
    CORPUS,
    NGRAM_LINES,
    PHRASE_LINES,
    make_corpus_df,
    make_lines_df,
)

LINES = NGRAM_LINES + PHRASE_LINES
HITS = [
    (*feature, pair_id)
    for pair_id, matched_features in brute_force.matches(
        CORPUS, brute_force.line_features(LINES)
    ).items()
    for feature in matched_features
]


@pytest.fixture
def corpus(spark):
    return make_corpus_df(spark, CORPUS)


@pytest.fixture
def features(spark):
    return line_features(make_lines_df(spark, LINES))


def test_phrases_match_whole_tokens_across_breaking_whitespace(spark):
    sources = [
        "a  b",
        "a\tb",
        "ab",
        "a b:",
        "a \u200bb",
        "a\xa0b",
        "A b",
        None,
        "b a b a b",
    ]
    corpus = make_corpus_df(spark, {i: (src, "x") for i, src in enumerate(sources)})
    features = line_features(
        make_lines_df(spark, ["a b", "a  b", "a\tb", "", "a ||| x"])
    )
    assert_same_rows(
        matching.match_phrases(corpus, features).collect(),
        [("a b", 0), ("a b", 1), ("a b", 8)],
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("max_listed_targets", [2, matching.MAX_LISTED_TARGETS])
def test_hits_match_brute_force(corpus, features, monkeypatch, max_listed_targets):
    monkeypatch.setattr(matching, "MAX_LISTED_TARGETS", max_listed_targets)
    assert_same_rows(matching.match_phrase_pairs(corpus, features).collect(), HITS)


@pytest.mark.usefixtures("either_plan")
def test_postings_search_matches_brute_force(corpus, features):
    hit_starts = [
        brute_force.starts(CORPUS[pair_id][0], source) for source, _, pair_id in HITS
    ]
    expected = [
        (*hit, starts[0], len(starts))
        for hit, starts in zip(HITS, hit_starts, strict=True)
    ]
    assert_same_rows(
        search_postings(term_postings(corpus), features).collect(), expected
    )


def test_postings_search_requires_adjacent_tokens(spark):
    postings_df = term_postings(
        make_corpus_df(spark, {1: ("a other b", ""), 2: ("other a b", "")})
    )
    features = line_features(make_lines_df(spark, ["a b", "a  b", "a \n b"]))
    assert search_postings(postings_df, features).collect() == [("a b", "", 2, 1, 1)]


def test_phrase_matches_at_end_of_very_long_text(spark):
    words = [f"w{i}" for i in range(200_000)]
    corpus = make_corpus_df(spark, {1: (" ".join(words), "x")})
    phrase = " ".join(words[-40:])
    matches_df = matching.match_phrases(
        corpus, line_features(make_lines_df(spark, [phrase]))
    )
    assert matches_df.collect() == [(phrase, 1)]


def test_longest_match_has_no_length_limit(spark):
    words = [f"w{i}" for i in range(400)]
    phrase = " ".join(words[37:330])
    sources = [phrase, f"x {phrase}", " ".join(words[300:])]
    corpus = make_corpus_df(spark, {i: (src, "") for i, src in enumerate(sources)})
    seed = make_lines_df(spark, [" ".join(words), "w40 w38", "none", ""])
    assert_same_rows(
        longest_matches(corpus, seed).collect(),
        [
            (0, 293, 37, phrase, 2),
            (1, 1, 0, "w40", 2),
            (2, 0, None, None, 0),
            (3, 0, None, None, 0),
        ],
    )


def test_small_feature_set_is_matched_without_shuffling_corpus(spark, corpus, capsys):
    features = FeatureSet.of(line_features(make_lines_df(spark, ["a", "a b ||| x"])))
    occurrences(tokenise(corpus), features).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    for forbidden_operator in ("hashpartitioning", "NestedLoop", "Cartesian", "Python"):
        assert forbidden_operator not in plan


def test_frequent_phrases_are_broadcast_when_feature_set_exceeds_threshold(
    corpus, features, configure, monkeypatch
):
    broadcast_dfs = []
    original_commonest = matching._commonest

    def spy(*args):
        broadcast_dfs.append(original_commonest(*args))
        return broadcast_dfs[-1]

    monkeypatch.setattr(matching, "_commonest", spy)
    configure(BROADCAST_BYTES, 2500)
    matches_df = occurrences(tokenise(corpus), FeatureSet.of(features))
    expected = [
        (*hit, i) for hit in HITS for i in brute_force.starts(CORPUS[hit[2]][0], hit[0])
    ]
    assert_same_rows(
        matches_df.select(*FEATURE, "pair_id", "start").collect(), expected
    )
    frequent = {row.src_phrase for row in broadcast_dfs[0].collect()}
    matched = {hit[0] for hit in HITS}
    assert matched & frequent and matched - frequent


def test_non_broadcast_matching_handles_duplicate_and_null_keys(spark, configure):
    configure(BROADCAST_BYTES, 1)
    corpus = spark.range(3).selectExpr(
        "if(id < 2, 7, NULL) AS pair_id", "'b a' src", "'' trg"
    )
    matches_df = occurrences(
        tokenise(corpus), FeatureSet.of(line_features(make_lines_df(spark, ["a"])))
    )
    assert_same_rows(
        matches_df.select("pair_id", "start").collect(), [(7, 1), (7, 1), (None, 1)]
    )


def test_phrase_with_many_translations_avoids_sort_merge_join(spark, capsys):
    lines = [f"a ||| the t{i}" for i in range(400)] + ["a", "b ||| t7"]
    corpus = make_corpus_df(
        spark, {1: ("a b a", "the t7 the t7 t8"), 2: ("a", None), 3: ("c", "t7")}
    )
    matches_df = occurrences(
        tokenise(corpus), FeatureSet.of(line_features(make_lines_df(spark, lines)))
    )
    matches_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    expected = [
        ("a", target, 1, start) for target in ("", "the t7") for start in (0, 2)
    ]
    expected += [("b", "t7", 1, 1), ("a", "", 2, 0)]
    assert_same_rows(
        matches_df.select(*FEATURE, "pair_id", "start").collect(), expected
    )


def test_match_phrase_pairs_uses_single_join(spark, corpus, capsys):
    matching.match_phrase_pairs(
        corpus, line_features(make_lines_df(spark, ["a ||| x"]))
    ).explain()
    assert capsys.readouterr().out.count("Join ") == 1


def test_few_unigrams_among_many_phrases_avoid_postings_shuffle(
    spark, configure, capsys
):
    configure(BROADCAST_BYTES, 2000)
    postings_df = term_postings(make_corpus_df(spark, {1: ("a b a", "")}))
    lines = [
        "a",
        *(" ".join(f"{i:b}").replace("1", "a").replace("0", "b") for i in range(4, 64)),
    ]
    matches_df = search_postings(
        postings_df, line_features(make_lines_df(spark, lines))
    )
    matches_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [term" not in plan and "Join [feature_id" not in plan
    assert_same_rows(matches_df.collect(), [("a", "", 1, 0, 2), ("a b a", "", 1, 0, 1)])


def test_large_postings_are_sorted_across_multiple_tasks(corpus, configure):
    postings_df = term_postings(stage(corpus).rows)
    configure(TASK_BYTES, 50_000)
    sorted_table = stage(postings.sort_by_term(postings_df))
    assert (
        len(sorted_table.rows.inputFiles()) > 2
        and sorted_table.n_rows == postings_df.count()
    )


def test_short_phrases_are_searched_only_for_lines_without_longer_match(
    spark, monkeypatch
):
    searched_phrases = set()
    original_of = FeatureSet.of

    def spy(features):
        searched_phrases.update(row.src_phrase for row in features.collect())
        return original_of(features)

    monkeypatch.setattr(FeatureSet, "of", spy)
    corpus = make_corpus_df(
        spark, {1: ("a b c d e", ""), 2: ("p q r", ""), 3: ("y", "")}
    )
    seed = make_lines_df(spark, ["z a b c d e", "p q r s", "x y", "b c d e", "y"])
    expected = [(0, 5, 1, "a b c d e", 1), (1, 3, 0, "p q r", 1), (2, 1, 1, "y", 1)]
    expected += [(3, 4, 0, "b c d e", 1), (4, 1, 0, "y", 1)]
    assert_same_rows(longest_matches(corpus, seed).collect(), expected)
    assert not searched_phrases & {"a", "a b c", "p", "p q"}


def test_rare_phrase_candidates_are_prefiltered_before_building_ngram_text(
    spark, configure, monkeypatch
):
    filtered_dfs = []
    original_prefilter = matching.drop_sure_misses

    def spy(*args):
        filtered_dfs.append(original_prefilter(*args))
        return filtered_dfs[-1]

    monkeypatch.setattr(matching, "drop_sure_misses", spy)
    configure(BROADCAST_BYTES, 1)
    corpus = make_corpus_df(spark, {1: (" ".join(f"w{i}" for i in range(100)), "")})
    features = FeatureSet.of(line_features(make_lines_df(spark, ["w7 w8"])))
    assert occurrences(tokenise(corpus), features).select(
        "pair_id", "start"
    ).collect() == [(1, 7)]
    assert "_run" not in filtered_dfs[0].columns and filtered_dfs[0].count() < 10


def test_long_target_text_is_not_scanned_for_most_absent_translations(
    spark, monkeypatch
):
    n_scans = spark.sparkContext.accumulator(0)

    def contains_spy(text, phrase):
        n_scans.add(1)
        return phrase in text

    monkeypatch.setattr(F, "contains", udf(contains_spy, "boolean"))
    corpus = make_corpus_df(spark, {1: ("a", " ".join(f"t{i}" for i in range(1000)))})
    absent_targets = [f"u{i}" for i in range(100)] + [
        f"t{i + 1} t{i}" for i in range(100)
    ]
    expected = {"t998 t999": 1, **dict.fromkeys(absent_targets, 0)}
    features = line_features(
        make_lines_df(spark, [f"a ||| {target}" for target in expected])
    )
    assert (
        dict(feature_hit_estimates(corpus, features).drop("src_phrase").collect())
        == expected
    )
    assert 0 < n_scans.value < 20


@pytest.mark.usefixtures("either_plan")
def test_target_phrases_match_in_texts_of_varying_length(spark):
    words = [f"t{i}" for i in range(300)]
    pairs = {n: ("a", " ".join(words[300 - n :])) for n in (*range(35), 64, 65, 300)}
    targets = [
        "",
        "t299 t298",
        "t296 t297 t298 t0",
        *brute_force.ngrams(words[-40:], 5),
    ]
    lines = [f"a ||| {target}" for target in targets]
    expected = brute_force.matches(pairs, brute_force.line_features(lines))
    features = line_features(make_lines_df(spark, lines))
    matches_df = matching.match_phrase_pairs(make_corpus_df(spark, pairs), features)
    assert_same_rows(
        matches_df.collect(),
        [(*feature, n) for n in expected for feature in expected[n]],
    )
