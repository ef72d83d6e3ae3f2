"""Conversation formatting for fine-tuning, with per-turn spans and a loss mask."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    expr,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pairsift.llm.chat_spans import locate_turns
from pairsift.llm.chat_template import (
    Template,
    Turn,
    parse_chatml,
    render_chatml,
    unescape,
)
from pairsift.llm.documents import text_of
from pairsift.llm.workers import ship_package
from pairsift.plans.joins import lookup, union_all
from pairsift.plans.ranking import rank_rows
from pairsift.plans.staging import stage

_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "opening", "text_hash")
_CONTEXT_TURNS = 2
_ROWS_PER_BATCH = 256

_OUTPUT_SCHEMA = (
    "conv_id long, part long, formatted string, "
    "turn_spans array<struct<role: string, start: int, text_start: int, text_end: int, end: int>>, "
    "loss_spans array<struct<start: int, end: int>>, rewrites_history boolean"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)


def format_conversations(
    turns: DataFrame,
    template: Template = render_chatml,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 64,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns the ``formatted`` text, its ``turn_spans``, the ``loss_spans`` covering the texts of
    `loss_roles`, and a ``rewrites_history`` flag. A conversation of up to `turns_per_part` turns
    produces one row with ``is_whole`` set. Longer ones are split across tasks and produce rows to
    concatenate in ``part`` order. Parts are rendered with two context turns on each side, so their
    concatenation matches the full rendering unless the template needs more context.

    Null roles and texts are treated as empty, and text length is unlimited. Null turn numbers sort
    last. Ties are broken by role, text prefix and text hash, and duplicate rows count as separate
    turns. Rows with a null id form one conversation. Other columns are ignored, and empty input
    returns no rows.
    """
    if turns_per_part < _CONTEXT_TURNS:
        raise ValueError(f"a part needs at least {_CONTEXT_TURNS} turns")
    ship_package(turns.sparkSession)
    normalized_df = turns.select(
        expr("bigint(conv_id) AS conv_id"),
        expr("turn IS NULL AS is_unnumbered"),
        expr("coalesce(turn, 0) AS turn"),
        expr("make_valid_utf8(coalesce(role, '')) AS role"),
        text_of(turns),
    ).selectExpr("*", "left(text, 16) AS opening", "xxhash64(text) AS text_hash")
    turn_counts = normalized_df.groupBy("conv_id").agg(count("*").alias("n_turns"))
    long_conversations = stage(turn_counts.where(col("n_turns") > turns_per_part))

    def render(df: DataFrame, is_whole: bool) -> DataFrame:
        sorted_turns = array_sort(
            collect_list(struct("side", *_SORT_COLUMNS, "text"))
        ).alias("turns")
        parts = df.groupBy("conv_id", "part").agg(sorted_turns)
        parts = parts.select(
            "conv_id", "part", "turns.side", "turns.role", "turns.text"
        )
        rendered = _map_rows(
            parts,
            lambda rows: _render_parts(rows, template, loss_roles),
            _OUTPUT_SCHEMA,
        )
        return rendered.withColumn("is_whole", lit(is_whole))

    single_part_columns = {"part": lit(0), "side": lit(0)}
    if not long_conversations.n_rows:
        return render(normalized_df.withColumns(single_part_columns), is_whole=True)
    normalized_df = lookup(
        normalized_df, long_conversations, ["conv_id"], "left", null_safe=True
    )
    single_part_df = normalized_df.where("n_turns IS NULL").withColumns(
        single_part_columns
    )
    multi_part_df = _split_into_parts(
        normalized_df.where("n_turns IS NOT NULL"), turns_per_part
    )
    return union_all(
        [render(single_part_df, is_whole=True), render(multi_part_df, is_whole=False)]
    )


def digest_chatml(parts: DataFrame) -> DataFrame:
    """Parse ChatML and compute counts and digests of each conversation's turns and loss spans.

    SHA-256 digests of separate parts cannot be combined, so the parts of a long conversation are
    streamed through one hasher in order, without loading them all into memory.
    """
    columns = ("conv_id", "formatted", "loss_spans", "rewrites_history")
    multi_part_df = parts.where("NOT is_whole").repartition("conv_id")
    subsets = (
        parts.where("is_whole"),
        multi_part_df.sortWithinPartitions("conv_id", "part"),
    )
    return union_all(
        [
            _map_rows(df.select(*columns), _digest_parts, _DIGEST_SCHEMA)
            for df in subsets
        ]
    )


def _split_into_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Replicate each turn to every ``part`` that needs it; nonzero ``side`` marks context turns."""
    first_part = f"greatest(place - {_CONTEXT_TURNS}, 0) DIV {turns_per_part}"
    last_part = f"least(place + {_CONTEXT_TURNS}, n_turns - 1) DIV {turns_per_part}"
    return (
        rank_rows(stage(df), _SORT_COLUMNS, by=["conv_id"], name="place")
        .selectExpr("*", f"explode(sequence({first_part}, {last_part})) AS part")
        .selectExpr("*", f"place DIV {turns_per_part} - part AS side")
    )


def _render_parts(
    parts: Iterable[tuple], template: Template, loss_roles: Sequence[str]
) -> Iterator[tuple]:
    for conv_id, part, sides, roles, texts in parts:
        formatted, spans, rewrites_history = locate_turns(
            template, list(map(Turn, roles, texts))
        )
        part_spans = [
            span for span, side in zip(spans, sides, strict=True) if side == 0
        ]
        start, end = part_spans[0].start, part_spans[-1].end
        turn_spans = [
            (role, *(offset - start for offset in offsets))
            for role, *offsets in part_spans
        ]
        loss_spans = [(a, b) for role, _, a, b, _ in turn_spans if role in loss_roles]
        yield conv_id, part, formatted[
            start:end
        ], turn_spans, loss_spans, rewrites_history


def _digest_parts(parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, key=itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        rewritten = False
        for _, formatted, loss_spans, rewrites_history in conv_parts:
            for role, text in parse_chatml(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in loss_spans:
                text = unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
            n_chars += len(formatted)
            rewritten |= rewrites_history
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars, rewritten


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator in small Arrow batches."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            tuple(row.values())
            for batch in batches
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return df.mapInArrow(map_partition, schema)
