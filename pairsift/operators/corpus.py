"""Sentence-pair corpora: pair sizes, language direction, and source and target sides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_subtract, when

from pairsift.functions.tokens import replace_with_spaces, piece_count

PAIR_KEY = ("pair_id",)
SIDES = ("src", "trg")


def pair_size() -> Column:
    """Count the tokens in both texts of a pair, splitting on single spaces."""
    return piece_count("src") + piece_count("trg")


def with_size(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("size", pair_size())


def with_languages(pairs: DataFrame, src_lang: str, trg_lang: str) -> DataFrame:
    """Add the language tag columns ``src_lang`` and ``trg_lang``."""
    if src_lang == trg_lang:
        raise ValueError(
            f"the two sides need different language tags, not {src_lang!r} twice"
        )
    return pairs.withColumns({"src_lang": lit(src_lang), "trg_lang": lit(trg_lang)})


def swap_sides(corpus: DataFrame) -> DataFrame:
    return corpus.withColumns({"src": col("trg"), "trg": col("src")})


def orient_pairs(corpus: DataFrame, lang_from: str, lang_to: str) -> DataFrame:
    """Filter to a language pair, swapping sides where needed so that ``src`` is in `lang_from`.

    `corpus` has each pair's languages in ``src_lang`` and ``trg_lang``. The result replaces these
    columns with a ``swapped`` flag.
    """
    is_forward = (col("src_lang") == lang_from) & (col("trg_lang") == lang_to)
    is_swapped = (col("src_lang") == lang_to) & (col("trg_lang") == lang_from)
    oriented_cols = {
        "src": when(is_swapped, col("trg")).otherwise(col("src")),
        "trg": when(is_swapped, col("src")).otherwise(col("trg")),
        "swapped": is_swapped,
    }
    return (
        corpus.where(is_forward | is_swapped)
        .withColumns(oriented_cols)
        .drop("src_lang", "trg_lang")
    )


def explode_sides(corpus: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot each pair into two rows with `passthrough_cols`, ``side`` and ``text``."""
    return corpus.select(
        *passthrough_cols, expr("stack(2, 'src', src, 'trg', trg) AS (side, text)")
    )


def explode_languages(pairs: DataFrame) -> DataFrame:
    """Unpivot each language-tagged pair into two rows with each side's ``lang`` and ``text``."""
    return pairs.select(
        "*", expr("stack(2, src_lang, src, trg_lang, trg) AS (lang, text)")
    )


def document_corpus(documents: DataFrame) -> DataFrame:
    """Convert each document's ``text`` into a single-line source with a null target."""
    sides = {"src": replace_with_spaces("text", "\n"), "trg": lit(None).cast("string")}
    return documents.withColumns(sides).drop("text")


def dialogue_corpus(turns: DataFrame) -> DataFrame:
    """Pair each user turn with the assistant's next turn, keyed by ``conv_id`` and ``turn``.

    Incomplete rows are dropped. If a turn and role have several texts, the smallest is kept,
    so that the result does not depend on row order.
    """
    is_prompt = col("role") == "user"
    is_reply = col("role") == "assistant"
    prompt_turn = when(is_prompt, col("turn")).otherwise(try_subtract("turn", lit(1)))
    return (
        turns.where(is_prompt | is_reply)
        .groupBy("conv_id", prompt_turn.alias("turn"))
        .agg(
            replace_with_spaces(F.min(when(is_prompt, col("text"))), "\n").alias("src"),
            replace_with_spaces(F.min(when(is_reply, col("text"))), "\n").alias("trg"),
        )
        .dropna()
    )
