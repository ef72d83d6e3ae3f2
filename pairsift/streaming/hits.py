"""Incremental counts of matching pairs over streams of seed lines or pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from pairsift.functions.columns import utc_date
from pairsift.operators.features import FEATURE, distinct_features, seed_features
from pairsift.operators.matching import FeatureSet, count_hits, hit_details, tokenise
from pairsift.operators.postings import sort_by_term, posting_hits, term_postings
from pairsift.plans.staging import Staged, evaluate_once, stage
from pairsift.sources.versions import VersionedTables
from pairsift.streaming.sinks import commit_batches, stream_tables

_SEED_FEATURES = "seed_features"
_POSTINGS = "postings"
_HITS = "hits"
_DAILY_HITS = "daily_hits"


def track_seed_features(
    test_lines: DataFrame, corpus: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Track the features of each incoming test set and their hit counts in a static corpus.

    The corpus postings are written on the first run and reused on every restart. Each batch reads
    only the postings of features not seen in an earlier batch.
    """
    key = ["test_set", *FEATURE]
    stored_tables = stream_tables(corpus.sparkSession, out)
    if _POSTINGS not in stored_tables:
        stored_tables.replace(
            _POSTINGS, sort_by_term(term_postings(corpus)), partition_by=["side"]
        )
        stored_tables.commit()

    def process_batch(batch_df: DataFrame, tables: VersionedTables) -> None:
        batch_counts = stage(
            distinct_features(seed_features(batch_df), ["test_set", "line_no"])
            .groupBy(*key)
            .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
        )
        grouped = _union_stored_rows(batch_counts, tables, _SEED_FEATURES, key).groupBy(
            *key
        )
        totals_df = grouped.agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_line_no").alias("first_line_no"),
        )
        tables.merge(_SEED_FEATURES, totals_df, key)
        features = batch_counts.derived(distinct_features(batch_counts.rows))
        if _HITS in tables:
            known_df = tables.read(_HITS).join(
                features.join_side(), list(FEATURE), "left_semi"
            )
            features = features.derived(
                features.rows.join(known_df, list(FEATURE), "left_anti")
            )
        unseen = FeatureSet.of(features.rows)
        if _HITS not in tables or unseen.table.n_rows:
            tables.merge(
                _HITS, count_hits(posting_hits(tables.read(_POSTINGS), unseen), unseen)
            )

    return commit_batches(test_lines, process_batch, out, interval)


def read_seed_features(spark: SparkSession, out: str) -> DataFrame:
    """Return each test set's features with ``n_lines``, ``first_line_no`` and ``n_hits``."""
    tables = stream_tables(spark, out)
    features = tables.read(_SEED_FEATURES)
    return features.join(tables.read(_HITS), list(FEATURE)).select(
        *features.columns, "n_hits"
    )


def track_daily_hits(
    pairs: DataFrame, features: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Count the incoming pairs that match each feature, by UTC date of ``added_at``."""
    feature_set = FeatureSet.of(features)
    key = ["added_on", *FEATURE]

    def process_batch(batch_df: DataFrame, tables: VersionedTables) -> None:
        tokenised_df = evaluate_once(
            tokenise(stage(batch_df).rows), added_on=utc_date("added_at")
        )
        counts_df = (
            hit_details(tokenised_df, feature_set, keep=["added_on"])
            .groupBy("feature_id", "added_on")
            .agg(count("*").alias("n_hits"))
        )
        batch_counts = stage(feature_set.describe(counts_df).select(*key, "n_hits"))
        grouped = _union_stored_rows(batch_counts, tables, _DAILY_HITS, key).groupBy(
            *key
        )
        tables.merge(_DAILY_HITS, grouped.agg(F.sum("n_hits").alias("n_hits")), key)

    return commit_batches(pairs, process_batch, out, interval)


def read_daily_hits(spark: SparkSession, out: str) -> DataFrame:
    return stream_tables(spark, out).read(_DAILY_HITS)


def _union_stored_rows(
    batch_counts: Staged, tables: VersionedTables, name: str, key: list[str]
) -> DataFrame:
    """Union a batch's counts with the stored rows that have the same keys."""
    if name not in tables:
        return batch_counts.rows
    return batch_counts.rows.unionByName(
        tables.read_keys(name, batch_counts.select(*key))
    )
