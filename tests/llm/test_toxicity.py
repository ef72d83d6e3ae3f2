import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairsift.llm.lexicon import MixturePrior, TermTree, Tokens
from pairsift.llm.segments import ChanceModel, maximal_segments
from pairsift.llm.toxicity import Curve, ToxicitySettings, fit_toxicity, score_toxicity
from tests.llm.samples import make_documents_df, edge_case_documents, random_text

# Nonsense words used as placeholders for toxic terms.
INSULTS = ["grumpf", "snarkle", "blegh"]
LABEL_SCHEMA = "doc_id long, toxic int"


def brute_force_segments(weights: list[int], start: int, end: int) -> list[tuple]:
    """Find the shortest maximum-scoring segment, then recurse to its left and right."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(weights[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(weights[a:b]) <= 0:
        return []
    left = brute_force_segments(weights, start, a)
    right = brute_force_segments(weights, b, end)
    return [*left, (a, b, sum(weights[a:b])), *right]


@given(st.lists(st.integers(-5, 5), max_size=25), st.integers(-2, 6))
def test_scan_finds_all_maximal_segments(weights, min_score):
    expected = [
        s for s in brute_force_segments(weights, 0, len(weights)) if s[2] >= min_score
    ]
    assert maximal_segments(np.array(weights, float), min_score) == expected


def test_chance_model_recovers_gumbel_parameters():
    rng = np.random.default_rng(0)
    lengths = rng.integers(50, 5000, 20_000)
    model = ChanceModel.fit(rng.gumbel(np.log(0.1 * lengths) / 2, 1 / 2), lengths)
    assert model.decay == pytest.approx(2, rel=0.03)
    assert np.exp(model.log_rate) == pytest.approx(0.1, rel=0.2)
    assert model.surprise(700, model.threshold(700, 0.01)) == pytest.approx(
        -np.log(0.01)
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aB İΣ_1½é漢😀.\x00"), max_size=4))
def test_tokens_match_word_regex(texts):
    tokens = Tokens(texts)
    matches = [
        list(re.finditer(r"\w+", text.replace("İ", "i").lower())) for text in texts
    ]
    assert tokens.words.take(tokens.word_of).to_pylist() == [
        m[0] for doc in matches for m in doc
    ]
    spans = [doc_spans.tolist() for doc_spans in tokens.by_text(tokens.spans)]
    assert spans == [[list(m.span()) for m in doc] for doc in matches]


def test_predictive_stem_boosts_word_forms_and_weak_signal_gets_no_weight():
    counts = {
        "the$": (900, 100),
        "le$": (160, 40),
        "grum": (0, 9),
        "grum$": (0, 2),
        "rare": (0, 2),
        "rare$": (0, 2),
    }
    tree = TermTree(pa.array(list(counts)))
    log_odds = MixturePrior().log_odds(tree, np.array(list(counts.values())))
    term_ids = tree.look_up(Tokens(["The le grum grumy rare x"]))
    neutral, weak, seen, unseen, rare, unknown = log_odds[term_ids]
    base_rate = 155.5 / 1216

    def posterior(n_toxic: int, prior: float) -> float:
        ratios = (
            (3 + i) / (3.5 + i) * (30 + i) / (30 * base_rate + i)
            for i in range(n_toxic)
        )
        odds = prior / (1 - prior) * math.prod(ratios)
        return odds / (1 + odds)

    def expected_log_odds(n_toxic: int, prior: float) -> float:
        rate = base_rate + posterior(n_toxic, prior) * (
            (n_toxic + 3) / (n_toxic + 3.5) - base_rate
        )
        return math.log(rate / (1 - rate) * (1 - base_rate) / base_rate)

    assert rare == pytest.approx(expected_log_odds(2, 0.001))
    assert unseen == pytest.approx(expected_log_odds(9, 0.001))
    assert seen == pytest.approx(
        expected_log_odds(2, 0.001 + 0.5 * posterior(7, 0.001))
    )
    assert seen > 10 * rare and max(abs(neutral), weak) < 0.01 and unknown == 0


def test_label_noise_raises_curve_floor_without_flattening_slope():
    rng = np.random.default_rng(0)
    surprisals = np.concatenate([rng.exponential(size=2000), rng.uniform(20, 200, 200)])
    curve = Curve.fit(surprisals, (surprisals >= 20) | (np.arange(2200) % 50 == 0))
    assert curve.floor == pytest.approx(0.02, abs=0.005)
    assert curve.probability(5) < 0.1 and curve.probability(30) > 0.9


def test_curve_is_flat_when_scores_and_labels_are_negatively_correlated():
    curve = Curve.fit(np.arange(100.0), np.arange(100) < 20)
    assert curve.probability(0) == curve.probability(99) == pytest.approx(0.2, abs=0.01)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    docs = [(i, random_text(rng, 100, vocabulary=300)) for i in range(200)]
    for i in range(0, 200, 4):
        docs[i] = (
            i,
            f"{docs[i][1]} {' '.join(rng.sample(INSULTS, 2))} {random_text(rng, 9, 300)}",
        )
    return docs, [(i, int(i % 4 == 0)) for i in range(200)]


@pytest.fixture(scope="module")
def model(spark, examples):
    docs, labels = examples
    edge_case_labels = [(None, 1), (1, None), (4, 1), (4, 0), (999, 1), (500, 0)]
    labels_df = spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)
    return fit_toxicity(
        make_documents_df(spark, [*docs, docs[0], (500, None), (None, "x")]), labels_df
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(1)
    first, second, third = (random_text(rng, 10_000, vocabulary=300) for _ in range(3))
    toxic_text = f"İİ {first} GRUMPF, snarkle! {second} blegh blegh"
    docs = make_documents_df(spark, [(0, f"{first} {second} {third}"), (1, toxic_text)])
    non_toxic, toxic = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert non_toxic.score < 0.3 and not non_toxic.passages
    assert toxic.score > 0.9
    assert [toxic_text[p.start : p.end] for p in toxic.passages] == [
        "GRUMPF, snarkle",
        "blegh blegh",
    ]


def test_duplicated_toxic_text_does_not_bias_benign_words(spark, examples):
    docs, labels = examples
    benign_text = " ".join(f"{i}thing" for i in range(300))
    copies = [(1000 + i, f"{benign_text} {' '.join(INSULTS)} {i}") for i in range(40)]
    labels = spark.createDataFrame(labels + [(i, 1) for i, _ in copies], LABEL_SCHEMA)
    model = fit_toxicity(make_documents_df(spark, docs + copies), labels)
    (benign_score, _), (toxic_score, _) = model.assess([benign_text, copies[0][1]])
    assert benign_score < 0.3 < toxic_score


def test_edge_case_rows(spark, model):
    rows = score_toxicity(
        make_documents_df(spark, edge_case_documents(), clashing=True), model
    ).collect()
    assert len(rows) == len(edge_case_documents())
    assert all(0 <= row.score <= 1 and row.kept == "own" for row in rows)
    assert {row.score for row in rows if not row.text} == {
        min(row.score for row in rows)
    }
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_model_respects_max_terms(spark, examples):
    docs, labels = examples
    settings = ToxicitySettings(max_labelled=100, max_terms=40)
    small_model = fit_toxicity(
        make_documents_df(spark, docs),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        settings,
    )
    assert len(small_model.terms) == 40


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_zero_without_toxic_labels(spark, examples, labels):
    docs = make_documents_df(spark, examples[0])
    empty_model = fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert {row.score for row in score_toxicity(docs, empty_model).collect()} == {0}
