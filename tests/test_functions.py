import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, struct

from pairsift.functions import decay, phrases, tokens
from pairsift.functions.columns import utc_date
from pairsift.operators.features import line_features
from pairsift.operators.ngrams import ngrams
from tests import brute_force
from tests.samples import make_df, make_lines_df

texts = st.lists(
    st.text(alphabet="ab.|| \t\n\x00\x1f\x85\xa0\u2007\u200b\u3000🙂", max_size=12)
)


def evaluate(spark, column, values):
    return [row[0] for row in make_lines_df(spark, values).select(column).collect()]


@pytest.mark.parametrize(
    ("text", "as_tokens", "as_pieces", "as_seed"),
    [
        ("a  b", ["a", "b"], ["a", "", "b"], ["a", "", "b"]),
        (" a", ["a"], ["", "a"], ["a"]),
        ("a  ", ["a"], ["a"], ["a"]),
        ("", [], [""], [""]),
        ("   ", [], [], [""]),
        ("a\tb", ["a", "b"], ["a\tb"], ["a\tb"]),
        ("\xa0a\u200b", ["\xa0a\u200b"], ["\xa0a\u200b"], ["a\u200b"]),
        (None, [], [], None),
    ],
)
def test_tokenisers_differ_on_irregular_whitespace(
    spark, text, as_tokens, as_pieces, as_seed
):
    tokenisers = (tokens.whitespace_tokens, tokens.space_tokens, tokens.seed_tokens)
    (actual,) = evaluate(
        spark, array(*(tokeniser("text") for tokeniser in tokenisers)), [text]
    )
    assert actual == [as_tokens, as_pieces, as_seed]


def test_whitespace_tokens_splits_only_on_breaking_whitespace(spark):
    values = [f"a{chr(code_point)}b" for code_point in range(0x3100)]
    actual = evaluate(spark, tokens.whitespace_tokens("text"), values)
    assert actual == [brute_force.tokens(value) for value in values]


@settings(max_examples=15, deadline=None, database=None)
@given(texts)
def test_text_functions_match_reference_implementations(spark, values):
    references = {
        tokens.whitespace_tokens: brute_force.tokens,
        tokens.space_tokens: brute_force.pieces,
        tokens.piece_count: lambda text: len(brute_force.pieces(text)),
        tokens.seed_tokens: lambda text: text.strip().split(" "),
        phrases.source_field: lambda text: brute_force.fields(text)[0],
        phrases.target_field: lambda text: brute_force.fields(text)[1],
    }
    actual = evaluate(
        spark, struct(*(spark_fn("text") for spark_fn in references)), values
    )
    assert list(map(list, actual)) == [
        [f(text) for f in references.values()] for text in values
    ]


@pytest.mark.parametrize("max_order", [1, 3, 4])
def test_ngrams_keep_duplicates_and_do_not_span_lines(spark, max_order):
    seed = ["a", "a a a", "a b c d", "a  b", "", " x\ty "]
    actual = (
        ngrams(make_lines_df(spark, seed), max_order)
        .orderBy("line_no", "n", "start")
        .collect()
    )
    expected = [brute_force.ngrams(line.strip().split(" "), max_order) for line in seed]
    assert [row.ngram for row in actual] == sum(expected, [])


def test_ngrams_rejects_order_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        ngrams(make_lines_df(spark, ["a"]), 0)


def test_only_standalone_period_or_comma_is_stop_feature(spark):
    lines = [".", " , ||| x", "?", "a .", "|||", "a ||| b ||| 0.7"]
    actual = (
        line_features(make_lines_df(spark, lines))
        .select("src_phrase", "trg_phrase")
        .collect()
    )
    assert actual == [("?", ""), ("a .", ""), ("", ""), ("a", "b")]


def test_language_tag_is_suffix_after_last_dot(spark):
    paths = ["v1.2/c.en", "c.tok.EN", "plain", "v1.2/plain", "end."]
    tags = evaluate(spark, phrases.language_tag("text"), paths)
    assert tags == ["en", "EN", "plain", "2/plain", ""]


def test_log_sum_exp_avoids_underflow(spark):
    exponents = array(
        *(decay.decay_exponent(lit(pos), lit(4.0)) for pos in (5000, 5001))
    )
    (score,) = evaluate(spark, decay.log_sum_exp(decay.to_natural_log(exponents)), [""])
    assert score == pytest.approx(5000 * math.log(0.5) + math.log(1.5 / 4), abs=1e-9)


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        (datetime(year, 12, 31, 23, 59, tzinfo=timezone.utc),) for year in (1969, 2025)
    ]
    dates = (
        make_df(spark, [*timestamps, (None,)], "at timestamp")
        .select(utc_date("at"))
        .collect()
    )
    assert dates == [(date(1969, 12, 31),), (date(2025, 12, 31),), (None,)]
