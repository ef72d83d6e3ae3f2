"""Streaming jobs over corpus lines: ``corpus_id``, ``line_no``, ``text`` and ``sent_at``.

Lines may be delivered more than once and are deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from pairsift.operators.alignment import (
    both_sides,
    corpus_languages,
    with_line_language,
)
from pairsift.operators.corpus import SIDES, with_size
from pairsift.operators.statistics import explode_words
from pairsift.plans.joins import pick_rows, union_all
from pairsift.plans.staging import Staged, stage
from pairsift.sources.versions import VersionedTables
from pairsift.streaming.sinks import commit_batches, stream_tables

_LINE_KEY = ["corpus_id", "line_no"]
_PAIRS = "pairs"
_PENDING = "waiting"
_RELEASED = "released"
_WORD_COUNTS = "word_counts"


def align_line_streams(
    sources: DataFrame, targets: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Append each pair to the stored corpus once its source and target lines have both arrived.

    A stream-stream join would keep every text in state indefinitely, because the matching line can
    arrive at any time. Instead, the state holds only the keys seen so far, and unmatched lines are
    buffered in a pending table. Each batch looks up its matches there and appends its own unmatched
    lines. The table is rewritten only when most of its lines have been paired.
    """

    def process_batch(batch_df: DataFrame, tables: VersionedTables) -> None:
        side_exprs = (f"if(side = '{side}', text, NULL) AS {side}" for side in SIDES)
        line_bounds = {"first": F.min("line_no"), "last": F.max("line_no")}
        batch = stage(
            batch_df.selectExpr(*_LINE_KEY, *side_exprs, "sent_at"), **line_bounds
        )
        sides_df = batch.rows.withColumn("has_waited", lit(False))
        if _PENDING in tables:
            matches_df = _find_pending_matches(tables.read(_PENDING), batch)
            sides_df = union_all(
                [sides_df, matches_df.withColumn("has_waited", lit(True))]
            )
        agg_exprs = (
            F.max(column).alias(column) for column in (*SIDES, "sent_at", "has_waited")
        )
        is_complete = col("src").isNotNull() & col("trg").isNotNull()
        metrics = {
            "n_lonely": count_if(~is_complete),
            "n_released": count_if("has_waited"),
        }
        lines = stage(sides_df.groupBy(*_LINE_KEY).agg(*agg_exprs), **metrics)

        pairs = with_size(lines.rows.where(is_complete)).withColumnRenamed(
            "sent_at", "complete_at"
        )
        tables.merge(_PAIRS, pairs.select(*_LINE_KEY, *SIDES, "size", "complete_at"))
        tables.merge(_PENDING, lines.rows.where(~is_complete).drop("has_waited"))
        tables.notes["n_waiting"] = (
            tables.notes.get("n_waiting", 0) + lines.facts["n_lonely"]
        )
        if n_paired := lines.facts["n_released"]:
            _mark_paired(
                tables, lines.rows.where("has_waited").select(*_LINE_KEY), n_paired
            )

    return commit_batches(
        _deduplicate_lines(sources, targets), process_batch, out, interval
    )


def read_aligned_lines(spark: SparkSession, out: str) -> DataFrame:
    """Return the complete pairs with their ``size`` and the timestamp of their later line."""
    return stream_tables(spark, out).read(_PAIRS)


def count_streamed_words(
    sources: DataFrame,
    targets: DataFrame,
    catalogue: DataFrame,
    out: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the ``freq`` and ``first_seen`` timestamp of each word, per language."""
    lines = with_line_language(
        _deduplicate_lines(sources, targets), corpus_languages(catalogue)
    )
    key = ["lang", "word"]
    counts_df = (
        explode_words(lines)
        .groupBy(*key)
        .agg(count("*").alias("freq"), F.min("sent_at").alias("first_seen"))
    )

    def process_batch(batch_df: DataFrame, tables: VersionedTables) -> None:
        tables.merge(_WORD_COUNTS, batch_df, key)

    return commit_batches(counts_df, process_batch, out, interval)


def read_streamed_words(spark: SparkSession, out: str) -> DataFrame:
    return stream_tables(spark, out).read(_WORD_COUNTS)


def _deduplicate_lines(sources: DataFrame, targets: DataFrame) -> DataFrame:
    return both_sides(sources, targets).dropDuplicates([*_LINE_KEY, "side"])


def _find_pending_matches(pending: DataFrame, batch: Staged) -> DataFrame:
    """Return pending lines matching the batch's keys, skipping files outside its line range."""
    in_range = pending.where(
        col("line_no").between(batch.facts["first"], batch.facts["last"])
    )
    return pick_rows(
        in_range, batch.derived(batch.rows.select(*_LINE_KEY).distinct()), _LINE_KEY
    )


def _mark_paired(
    tables: VersionedTables, paired_keys: DataFrame, n_paired: int
) -> None:
    """Soft-delete paired lines from the pending table, and purge them once they exceed half of it."""
    tables.merge(_RELEASED, paired_keys)
    n_pending = tables.notes["n_waiting"]
    n_deleted = tables.notes.get("n_released", 0) + n_paired
    if 2 * n_deleted > n_pending:
        tables.replace(
            _PENDING,
            tables.read(_PENDING).join(tables.read(_RELEASED), _LINE_KEY, "anti"),
        )
        tables.replace(_RELEASED, paired_keys.limit(0))
        n_pending, n_deleted = n_pending - n_deleted, 0
    tables.notes.update(n_waiting=n_pending, n_released=n_deleted)
