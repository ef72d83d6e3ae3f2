"""Incremental updates to a stored corpus, without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from pairsift.operators.corpus import explode_languages, with_languages, with_size
from pairsift.operators.postings import term_postings
from pairsift.operators.statistics import explode_words
from pairsift.operators.updates import latest_updates
from pairsift.plans.joins import pick_rows, union_all
from pairsift.plans.staging import Staged, stage
from pairsift.sources.corpus_store import PAIRS, POSTINGS, WORD_COUNTS, CorpusStore


def update_corpus(path: str, updates: DataFrame) -> CorpusStore:
    """Merge inserts, updates and deletes into a store, along with its postings and word counts.

    Only changed pairs are tokenised and written. An update is applied only if it is newer than
    the pair's last update, so duplicate and out-of-order updates are safe, and a run with no newer
    updates is a no-op. All tables are committed atomically.

    If the store holds multiple language pairs, updates must include ``src_lang`` and ``trg_lang``.
    """
    store = CorpusStore(updates.sparkSession, path)
    stored = store.tables.read(PAIRS)
    key = store.key
    latest = stage(_to_stored_rows(latest_updates(updates, key), store))
    existing = stage(pick_rows(stored, latest.select(*key), key))
    changes = _filter_newer_updates(latest, existing, key)
    if not changes.n_rows:
        return store

    # Columns missing from the updates are set to null in the upserted rows.
    upserts = stored.limit(0).unionByName(changes.rows, allowMissingColumns=True)
    store.tables.merge(PAIRS, upserts, key)
    added = changes.rows.where("NOT deleted")
    if POSTINGS in store.tables:
        postings = changes.rows.select(*key).join(
            term_postings(added, key), key, "left"
        )
        store.tables.merge(POSTINGS, postings, key)
    if WORD_COUNTS in store.tables:
        removed = pick_rows(
            existing.rows.where("NOT deleted"), changes.select(*key), key
        )
        _update_word_counts(store, added, removed)
    store.tables.commit()
    return store


def _to_stored_rows(updates: DataFrame, store: CorpusStore) -> DataFrame:
    if "src_lang" not in updates.columns:
        if len(store.languages) != 1:
            raise ValueError(f"updates must say which of {store.languages} they are in")
        updates = with_languages(updates, *store.languages[0])
    return with_size(updates).withColumnRenamed("update_id", "last_update_id")


def _filter_newer_updates(updates: Staged, stored: Staged, key: list[str]) -> Staged:
    """Keep updates whose pair has no stored version or an older one. Nulls sort first."""
    version = struct("changed_at", "last_update_id")
    stored_versions = stored.select(*key, version.alias("stored_age"))
    is_newer = col("stored_age").isNull() | (version > col("stored_age"))
    joined = updates.rows.join(stored_versions.join_side(), key, "left")
    return stage(joined.where(is_newer).drop("stored_age"))


def _update_word_counts(
    store: CorpusStore, added: DataFrame, removed: DataFrame
) -> None:
    """Apply word count deltas and drop words that no longer occur.

    The table is rewritten in full because it is small relative to the corpus.
    """
    counts = store.read_word_counts()
    word_key = [column for column in counts.columns if column != "freq"]
    increments, decrements = (
        explode_words(explode_languages(pairs)).select(
            *word_key, lit(sign).alias("freq")
        )
        for pairs, sign in ((added, 1), (removed, -1))
    )
    merged = (
        union_all([counts, increments, decrements])
        .groupBy(*word_key)
        .agg(F.sum("freq").alias("freq"))
    )
    store.write_word_counts(merged.where("freq > 0"))
