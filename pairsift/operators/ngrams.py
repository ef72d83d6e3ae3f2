"""N-grams of token arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, explode, expr

from pairsift.functions.tokens import seed_tokens
from pairsift.plans.staging import evaluate_once, repartition_small_input

DEFAULT_MAX_ORDER = 3


def explode_token_positions(rows: DataFrame, tokens: Column) -> DataFrame:
    """One row per token, with its index in ``start`` and the whole array in ``_tokens``.

    Generated code passes the array on without copying it, so callers may look ahead in it
    freely. They must drop it before any shuffle.
    """
    indexes = "if(size(_tokens) > 0, sequence(0, size(_tokens) - 1), NULL)"
    return evaluate_once(rows, _tokens=tokens).selectExpr(
        "*", f"explode({indexes}) AS start"
    )


def explode_ngrams(rows: DataFrame, tokens: Column, max_order: int) -> DataFrame:
    """Repeats each row for every run of 1 to `max_order` tokens: ``n``, ``start``, ``ngram``."""
    if max_order < 1:
        raise ValueError(
            f"the highest n-gram order must be at least 1, not {max_order}"
        )
    words = [f"get(_tokens, start + {offset})" for offset in range(max_order)]
    # A run that passes the end of the text holds a null word, and so is null itself.
    runs = [
        "concat(" + ", ' ', ".join(words[:n]) + ")" for n in range(1, max_order + 1)
    ]
    return (
        explode_token_positions(rows, tokens)
        .selectExpr("*", f"posexplode(array({', '.join(runs)})) AS (_shorter, ngram)")
        .where("ngram IS NOT NULL")
        .select(*rows.columns, expr("_shorter + 1 AS n"), "start", "ngram")
    )


def explode_distinct_ngrams(
    rows: DataFrame, tokens: Column, max_order: int
) -> DataFrame:
    """Repeats each row for each different ``ngram`` of its tokens, which takes no shuffle."""
    runs = [
        f"array_distinct(transform(slice(_tokens, {n}, size(_tokens)), "
        f"(last, i) -> concat_ws(' ', slice(_tokens, i + 1, {n}))))"
        for n in range(2, max_order + 1)
    ]
    by_order = array(array_distinct("_tokens"), *map(expr, runs))
    return (
        evaluate_once(evaluate_once(rows, _tokens=tokens), _by_order=by_order)
        .selectExpr("*", "posexplode_outer(_by_order) AS (_shorter, _ngrams)")
        .select(
            *rows.columns, expr("_shorter + 1 AS n"), explode("_ngrams").alias("ngram")
        )
    )


def ngrams(seed: DataFrame, max_order: int = DEFAULT_MAX_ORDER) -> DataFrame:
    """All n-grams of each seed line's ``text``, repeats included. None crosses a line."""
    return explode_ngrams(
        repartition_small_input(seed), seed_tokens("text"), max_order
    ).drop("text")
