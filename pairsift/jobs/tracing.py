"""Trace training file lines, which have no ids, back to their corpus pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from pairsift.operators.corpus import PAIR_KEY, SIDES
from pairsift.plans.joins import lookup
from pairsift.plans.ranking import rank_rows
from pairsift.plans.staging import stage
from pairsift.sources.training_files import pair_text, read_scored_lines


def trace_training_file(
    path: str, corpus: DataFrame, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return each line's ``pair_text``, ``copy_no`` and ``score``, plus its pair's other columns.

    Lines with duplicate text are numbered from 1 by descending score, then matched in key order to
    the pairs with that text. Lines left unmatched have nulls in the corpus columns.
    """
    lines = stage(read_scored_lines(corpus.sparkSession, path))
    score_order = [expr("coalesce(nanvl(-score, NULL), double('inf'))"), "line_index"]
    ranked_lines = rank_rows(lines, score_order, by=["pair_text"]).drop("line_index")

    text_counts = stage(
        lines.rows.groupBy("pair_text").agg(count("*").alias("n_copies"))
    )
    corpus_texts = corpus.withColumn("pair_text", pair_text()).drop(*SIDES)
    matched_pairs = stage(lookup(corpus_texts, text_counts, ["pair_text"]))
    ranked_pairs = rank_rows(
        matched_pairs, key, by=["pair_text", "n_copies"], limit="n_copies"
    )
    return ranked_lines.join(ranked_pairs, ["pair_text", "rank"], "left").select(
        "pair_text", expr("rank + 1 AS copy_no"), "score", *corpus.drop(*SIDES).columns
    )
