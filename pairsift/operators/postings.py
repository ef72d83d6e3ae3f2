"""Build and search postings: a positional inverted index over both sides of each pair."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from pairsift.functions.phrases import has_irregular_whitespace
from pairsift.functions.tokens import whitespace_tokens
from pairsift.operators.corpus import PAIR_KEY, SIDES, explode_sides
from pairsift.operators.features import FEATURE
from pairsift.operators.matching import FeatureSet, hit_details
from pairsift.plans.joins import lookup, pick_rows, union_all
from pairsift.plans.staging import (
    Staged,
    repartition_texts,
    evaluate_once,
    measure,
    repartition_small_input,
    stage,
    estimate_text_tasks,
)

# Replaces tokens that no feature uses. It is whitespace, so no matchable phrase contains it.
_PLACEHOLDER_TOKEN = "\n"

_TERM_KEY = ("side", "term")
_MAX_IN_FILTER_TERMS = 2000
_MAX_EQUALITY_FILTER_TERMS = 64


def term_postings(corpus: DataFrame, key: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Return one row per ``side``, ``term`` and pair, with ascending token ``positions``.

    Each text's tokens are sorted within the row and split at term boundaries, so the largest
    table of a corpus is built without a shuffle.
    """
    texts = evaluate_once(
        explode_sides(repartition_small_input(corpus, *key), key),
        _tokens=whitespace_tokens("text"),
    )
    indexed_tokens = arrays_zip("_tokens", expr("sequence(0, size(_tokens) - 1)"))
    sorted_tokens = sort_array(indexed_tokens).cast(
        "array<struct<term: string, place: int>>"
    )
    texts = evaluate_once(texts.where("size(_tokens) > 0"), _sorted=sorted_tokens)
    texts = evaluate_once(
        texts, _terms=col("_sorted.term"), _places=col("_sorted.place")
    )
    boundaries = "filter(sequence(0, size(_terms)), i -> NOT get(_terms, i) <=> get(_terms, i - 1))"
    return (
        evaluate_once(texts, _cuts=expr(boundaries))
        .selectExpr("*", "posexplode_outer(_cuts) AS (_run, _first)")
        .where("_first < size(_terms)")
        .select(
            "side",
            expr("_terms[_first] AS term"),
            *key,
            expr("slice(_places, _first + 1, _cuts[_run + 1] - _first) AS positions"),
        )
    )


def term_dictionary(corpus: DataFrame) -> DataFrame:
    """Return the document frequency (``n_pairs``) and total ``freq`` per ``side`` and ``term``."""
    # Append each text's distinct tokens to its token array to compute both counts in one pass.
    return (
        evaluate_once(
            explode_sides(repartition_small_input(corpus)),
            _tokens=whitespace_tokens("text"),
        )
        .selectExpr(
            "*",
            "posexplode(concat(_tokens, array_distinct(_tokens))) AS (_place, term)",
        )
        .groupBy("side", "term")
        .agg(
            expr("count_if(_place >= size(_tokens)) AS n_pairs"),
            expr("count_if(_place < size(_tokens)) AS freq"),
        )
    )


def sort_by_term(postings: DataFrame, key: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Range-partition and sort postings for writing, so searches can skip files and pages.

    Including the key in the sort order spreads a frequent term's postings across many tasks.
    """
    sort_cols = ["side", "term", *key]
    n_tasks = estimate_text_tasks(postings)
    if n_tasks > int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return postings.repartitionByRange(n_tasks, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    return postings.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def search_postings(
    postings: DataFrame, features: DataFrame, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Find features from postings alone, with ``first_start`` and ``n_occurrences`` per hit."""
    hits = posting_hits(postings, FeatureSet.of(features), key, with_phrases=True)
    return hits.select(*FEATURE, *key, "first_start", "n_occurrences")


def posting_hits(
    postings: DataFrame,
    features: FeatureSet,
    key: Sequence[str] = PAIR_KEY,
    with_phrases: bool = False,
) -> DataFrame:
    """Compute the output of :func:`pairsift.operators.matching.hit_details` from postings.

    Only postings for the features' terms are read. Single-term features use them directly.
    """
    is_unmatchable = has_irregular_whitespace("src_phrase") | has_irregular_whitespace(
        "trg_phrase"
    )
    matchable = features.table.where(~is_unmatchable)
    in_phrase = bool_or("in_phrase").alias("in_phrase")
    terms = _feature_terms(matchable.rows).groupBy(*_TERM_KEY).agg(in_phrase)
    terms = stage(terms, any_phrase=bool_or("in_phrase"))
    postings = _push_down_term_filter(postings, terms)
    columns = [*key, "feature_id", *features.by, *(FEATURE if with_phrases else ())]

    unigrams = matchable.where(~_is_phrase()).select(
        "*", col("src_phrase").alias("term")
    )
    if not unigrams.is_small:
        unigrams = measure(unigrams.rows)
    hits = lookup(postings.where("side = 'src'"), unigrams, ["term"]).selectExpr(
        *columns, "positions[0] AS first_start", "size(positions) AS n_occurrences"
    )
    if not terms.facts["any_phrase"]:
        return hits
    terms = terms.where("in_phrase").select(*_TERM_KEY)
    phrases = replace(features, table=matchable.where(_is_phrase()))
    texts = _phrase_candidate_tokens(
        lookup(postings, terms, _TERM_KEY), terms, phrases, key
    )
    return union_all(
        [hits, hit_details(texts, phrases, key, with_phrases=with_phrases)]
    )


def _is_phrase() -> Column:
    return expr("trg_phrase <> '' OR contains(src_phrase, ' ')")


def _feature_terms(features: DataFrame) -> DataFrame:
    """Explode each ``feature_id`` into one row per token, with its ``side`` and ``term``."""
    columns = {
        "src": col("src_phrase"),
        "trg": col("trg_phrase"),
        "in_phrase": _is_phrase(),
    }
    texts = explode_sides(features.withColumns(columns), ["feature_id", "in_phrase"])
    return texts.withColumn("term", explode(whitespace_tokens("text"))).drop("text")


def _push_down_term_filter(postings: DataFrame, query_terms: Staged) -> DataFrame:
    """Filter postings by term with a predicate that can be pushed down to the scan.

    Parquet skips individual pages for a few equality predicates, and row groups for a longer IN
    list. A very large term set touches nearly all of them, so filtering is left to a join.
    """
    if query_terms.n_rows > _MAX_IN_FILTER_TERMS:
        return postings
    terms = {term for (term,) in query_terms.rows.select("term").collect()}
    literals = [
        f"string(X'{term.encode().hex()}')" for term in sorted(terms, key=len)
    ] or ["NULL"]
    if len(literals) <= _MAX_EQUALITY_FILTER_TERMS:
        return postings.where(" OR ".join(f"term = {literal}" for literal in literals))
    return postings.where(f"term IN ({', '.join(literals)})")


def _phrase_candidate_tokens(
    postings: DataFrame, terms: Staged, phrases: FeatureSet, key: Sequence[str]
) -> DataFrame:
    """Reconstruct the token arrays of pairs that contain the rarest term of any phrase.

    Joining phrases to postings term by term would duplicate a frequent term's postings for every
    phrase containing it. Instead, candidates' postings are sorted by position and matched as text.
    """
    doc_freqs = terms.derived(postings.groupBy(*_TERM_KEY).count())
    rarest_terms = (
        lookup(_feature_terms(phrases.rows), doc_freqs, _TERM_KEY, "left")
        .groupBy("feature_id")
        .agg(F.min(struct("count", *_TERM_KEY)).alias("rarest"))
        .select("rarest.side", "rarest.term")
    )
    rarest_terms = stage(rarest_terms.distinct())
    rare_postings = lookup(
        _push_down_term_filter(postings, rarest_terms), rarest_terms, _TERM_KEY
    )
    candidate_keys = stage(rare_postings.select(*key).distinct())
    n_tasks = max(
        estimate_text_tasks(postings),
        postings.sparkSession.sparkContext.defaultParallelism,
    )
    pair_terms = (
        pick_rows(postings, candidate_keys, key)
        .repartition(n_tasks, *key)
        .withColumn("place", explode("positions"))
        .groupBy(*key)
        .agg(*(_collect_positioned_terms(side).alias(side) for side in SIDES))
    )
    texts = pair_terms.select(
        *key, *(_fill_gaps(col(s)).alias(f"{s}_tokens") for s in SIDES)
    )
    # Stage the texts because searching a very large phrase set scans them several times.
    return repartition_texts(stage(texts).rows, *key)


def _collect_positioned_terms(side: str) -> Column:
    return sort_array(collect_list(when(col("side") == side, struct("place", "term"))))


def _fill_gaps(entries: Column) -> Column:
    """Build a token array from sorted (place, term) entries, padding gaps with placeholders."""

    def left_pad(entry: Column, index: Column) -> Column:
        gap = entry["place"] - coalesce(get(entries, index - 1)["place"] + 1, lit(0))
        return array_append(array_repeat(lit(_PLACEHOLDER_TOKEN), gap), entry["term"])

    return flatten(transform(entries, left_pad))
