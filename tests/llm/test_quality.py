import random

from pairsift.llm.quality import (
    Rule,
    RuleProfile,
    apply_cascade,
    evaluate_quality,
    profile_rules,
)
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, edge_case_documents, random_text

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_quality_counts_on_edge_case_rows(spark):
    docs = [*edge_case_documents(), (20, "a b c\n \na b c\n \na b c \n#* a b")]
    rows = evaluate_quality(
        make_documents_df(spark, docs, clashing=True), report=COUNTS
    ).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert tuple(row[name] for name in COUNTS) == brute_force.quality_counts(
            row.text
        )
        assert row.kept == (row.rejected_by is None)
        assert row.score == row["a.b"] == "own"
    assert {row.doc_id for row in rows if row.kept} == {6, 7, 11, None}


def test_each_rule_rejects_its_target_defect(spark):
    rng = random.Random(1)
    # One valid text, followed by texts with one deliberate defect each.
    texts_by_rule = {
        None: random_text(rng, 50),
        "too_short": random_text(rng, 49),
        "repeated_phrases": f"{random_text(rng, 30)} " * 2,
        "repeated_lines": "\n".join(
            f"{random_text(rng, 20)}\nx{i % 7}\ny{i % 11}" for i in range(70)
        ),
        "symbols": random_text(rng, 60).replace(" ", "# "),
        "word_length": random_text(rng, 60).replace("wörd", "wörd" * 5),
        "shouting": random_text(rng, 60).upper(),
        "numbers": " ".join(str(rng.randrange(10**6)) for _ in range(60)),
    }
    rows = evaluate_quality(
        make_documents_df(spark, list(enumerate(texts_by_rule.values())))
    ).collect()
    assert {row.rejected_by: row.text for row in rows} == texts_by_rule


def test_orders_rules_by_marginal_rejections_per_cost():
    outcomes = {
        frozenset({0, 1}): 50,
        frozenset({2}): 20,
        frozenset({3}): 30,
        frozenset(): 100,
    }
    assert RuleProfile([10, 20, 100, 1000], outcomes).best_order() == [0, 2, 3, 1]


def test_profiling_orders_equally_selective_rules_by_cost(spark):
    rules = [
        Rule("slow", lambda m: sum(range(200_000)) > 0 and m.n_words < 5),
        Rule("fast", lambda m: m.n_words < 5),
    ]
    profile = profile_rules(
        make_documents_df(spark, [(i, "w " * i) for i in range(10)]), rules
    )
    assert profile.outcomes == {frozenset({0, 1}): 5, frozenset(): 5}
    assert profile.best_order() == [1, 0]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda m: not m.n_words),
        Rule("sparse", lambda m: 4 / m.n_words > 2),
    ]
    rows = apply_cascade(
        make_documents_df(spark, [(0, ""), (1, "a"), (2, "a b")]), rules
    ).collect()
    assert {row.doc_id: row.rejected_by for row in rows} == {
        0: "empty",
        1: "sparse",
        2: None,
    }


def test_empty_table(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()
