"""Resolve index hits into the exact spans that duplicate earlier text.

An index reports ranges of windows, identified by start offset. A range flagged ``sure`` is a
confirmed duplicate. Windows in the remaining ranges are compared by 128-bit fingerprint. Identical
windows are shuffled to the same shard and compared with the first occurrence, never pairwise.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pairsift.llm.documents import KeyedDocuments
from pairsift.llm.parcels import (
    ShuffleBlock,
    Route,
    map_texts_to_blocks,
    blocks_from_arrow,
    decompress_records,
)
from pairsift.llm.windows import (
    LOCATION_FIELDS,
    SymbolChunk,
    group_start_indexes,
    find_duplicate_candidates,
    is_group_start,
    mix64,
    iter_symbol_buffers,
    window_hashes,
)
from pairsift.llm.workers import iter_rows
from pairsift.plans.joins import union_all
from pairsift.plans.limits import task_bytes
from pairsift.plans.staging import Staged, stage_and_clean_shuffle

RANGE = np.dtype([*LOCATION_FIELDS, ("length", "<i4"), ("sure", "?")])

_WINDOW = np.dtype([("high", "<u8"), ("low", "<u8"), *LOCATION_FIELDS])
_BY_DOCUMENT = (
    "doc long, variant long, ranges array<struct<start: int, end: int, sure: boolean>>"
)
_RANGES_PER_BATCH = 100_000

# An excerpt is a range plus the symbols it covers. Confirmed ranges don't need the symbols.
_EXCERPT = "doc long, variant long, start long, length long, sure boolean, text binary"
_EXCERPT_BATCH_BYTES = 2**22

# Compressed size of a window in a shuffle block. The fingerprint is incompressible.
_PACKED_WINDOW_BYTES = 20


def range_route(spark: SparkSession, n_ranges: int) -> Route:
    """Create a route that partitions ranges by document."""
    return Route.sized(spark, "range", RANGE, _document_hash, n_ranges)


def _document_hash(records: np.ndarray) -> np.ndarray:
    return mix64(records["doc"] ^ records["variant"]) >> np.uint64(16)


def make_ranges(
    locations: np.ndarray, length: np.ndarray | int, sure: bool
) -> np.ndarray:
    """Build ranges of `length` windows starting at the given record locations."""
    ranges = np.empty(len(locations), RANGE)
    for name, _ in LOCATION_FIELDS:
        ranges[name] = locations[name]
    ranges["length"], ranges["sure"] = length, sure
    return ranges


def merge_ranges(ranges: np.ndarray) -> np.ndarray:
    """Sort and merge adjacent or overlapping ranges with the same document and ``sure`` flag."""
    ranges = ranges.take(
        np.lexsort([ranges[name] for name in ("start", "sure", "variant", "doc")])
    )
    # Offset each group into a disjoint interval so a single running maximum works for all groups.
    starts = (
        np.cumsum(is_group_start(ranges["doc"], ranges["variant"], ranges["sure"]))
        << 32
    )
    starts += ranges["start"]
    max_ends = np.maximum.accumulate(starts + ranges["length"])
    is_new_range = starts > np.append(0, max_ends)[:-1]
    merged = ranges.compress(is_new_range)
    merged["length"] = max_ends[np.roll(is_new_range, -1)] - starts[is_new_range]
    return merged


def gather_ranges(route: Route, blocks: DataFrame, lengthen_by: int = 0) -> Staged:
    """Return one row of merged ``ranges`` for each document with at least one range."""

    def merge_shard(table: pa.Table) -> pa.Table:
        ranges = decompress_records(blocks_from_arrow(table), RANGE)
        ranges["length"] += lengthen_by
        ranges = merge_ranges(ranges)
        doc_starts = np.flatnonzero(is_group_start(ranges["doc"], ranges["variant"]))
        columns = [ranges["start"], ranges["start"] + ranges["length"], ranges["sure"]]
        items = pa.StructArray.from_arrays(
            list(map(np.array, columns)), ["start", "end", "sure"]
        )
        lists = pa.ListArray.from_arrays(
            np.append(doc_starts, len(ranges)).astype(np.int32), items
        )
        keys = {name: ranges[name][doc_starts] for name in ("doc", "variant")}
        return pa.table({**keys, "ranges": lists})

    rows = route.by_shard(route.deliver(blocks)).applyInArrow(merge_shard, _BY_DOCUMENT)
    n_records = "aggregate(ranges, 0L, (n, r) -> n + if(r.sure, 1, r.end - r.start))"
    return stage_and_clean_shuffle(
        rows, n_records=expr(f"coalesce(sum({n_records}), 0)")
    )


def find_repeated_spans(
    docs: KeyedDocuments,
    hits: Staged,
    to_symbols: Callable[[Iterator[tuple]], Iterator[tuple]],
    width: int,
    within_documents: bool,
) -> DataFrame:
    """Return ``doc``, ``variant`` and the maximal symbol ``spans`` covered by duplicate windows.

    Fingerprints can be many times larger than the text. In that case they are compared in multiple
    passes. Each pass handles one hash bucket and deletes its shuffle files before the next starts.

    :param hits: output of :func:`gather_ranges`. Every duplicate window must be in a confirmed
        range, or else both it and its first occurrence must be in unverified ranges.
    :param to_symbols: replaces the text (the third field of each row) with its symbols.
    :param within_documents: whether to also detect duplicates within the same document.
    """
    spark = hits.rows.sparkSession
    n_records = hits.facts["n_records"]
    n_passes, window_route = _plan_passes(
        spark, n_records, max(docs.n_bytes, task_bytes(spark))
    )
    doc_route = range_route(spark, n_records)

    def dedup_partition(
        excerpts: Iterator[tuple], source_id: int, pass_index: int = 0
    ) -> Iterator[list[ShuffleBlock]]:
        while True:
            confirmed: list[tuple] = []
            for buffer in iter_symbol_buffers(
                _iter_unverified_chunks(excerpts, width, confirmed), width
            ):
                high = window_hashes(buffer.symbols, width, lane=0)
                in_pass = (high >> np.uint64(32)) % np.uint64(n_passes) == pass_index
                starts = np.flatnonzero(buffer.is_window() & in_pass)
                records = buffer.records(starts, _WINDOW)
                records["high"] = high[starts]
                records["low"] = window_hashes(buffer.symbols, width, lane=1)[starts]
                earliest, duplicates = _deduplicate_windows(records, within_documents)
                yield window_route.send(earliest, source_id) + doc_route.send(
                    duplicates, source_id
                )
            yield doc_route.send(np.array(confirmed, RANGE), source_id)
            if len(confirmed) < _RANGES_PER_BATCH:
                return

    def dedup_shard(records: np.ndarray, shard: int) -> list[ShuffleBlock]:
        return doc_route.send(_deduplicate_windows(records, within_documents)[1], shard)

    def run_pass(
        rows: DataFrame, map_fn: Callable[..., Iterator[list[ShuffleBlock]]]
    ) -> DataFrame:
        return window_route.reduce(
            window_route.deliver(map_texts_to_blocks(rows, map_fn)), dedup_shard
        )

    def to_excerpts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return _iter_excerpts(to_symbols(rows), width)

    texts = docs.texts().join(hits.rows.hint("merge"), ["doc", "variant"])
    pass_results = []
    if n_passes == 1:
        blocks = run_pass(
            texts, lambda rows, source_id: dedup_partition(to_excerpts(rows), source_id)
        )
    else:
        excerpts_df = texts.mapInArrow(
            lambda batches: _batch_excerpts(to_excerpts(iter_rows(batches))), _EXCERPT
        )
        excerpts = stage_and_clean_shuffle(excerpts_df)
        for pass_index in range(n_passes):
            pass_df = excerpts.rows.where("NOT sure") if pass_index else excerpts.rows
            pass_results.append(
                stage_and_clean_shuffle(
                    run_pass(pass_df, partial(dedup_partition, pass_index=pass_index))
                )
            )
        excerpts.free()
        blocks = union_all([result.rows for result in pass_results])
    duplicate_ranges = gather_ranges(doc_route, blocks, lengthen_by=width - 1)
    for result in pass_results:
        result.free()
    spans = expr(
        "transform(ranges, r -> struct(r.start AS start, r.end AS end)) AS spans"
    )
    return duplicate_ranges.rows.select("doc", "variant", spans)


def _plan_passes(spark: SparkSession, n_records: int, room: int) -> tuple[int, Route]:
    """Return the fewest passes that each shuffle at most `room` bytes of windows, and a route."""
    for n_passes in count(1):
        records_per_pass = n_records // n_passes
        route = Route.sized(
            spark, "window", _WINDOW, lambda rows: rows["low"], records_per_pass
        )
        if route.n_steps * records_per_pass * _PACKED_WINDOW_BYTES <= room:
            return n_passes, route


def _iter_excerpts(rows: Iterator[tuple], width: int) -> Iterator[tuple]:
    for doc, variant, symbols, ranges in rows:
        for start, end, is_confirmed in map(dict.values, ranges):
            if is_confirmed:
                yield doc, variant, start, end - start, True, b""
            elif len(chunk := symbols[start : end + width - 1]) >= width:
                yield doc, variant, start, len(
                    chunk
                ) - width + 1, False, chunk.tobytes()


def _batch_excerpts(excerpts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _EXCERPT.split(",")]
    while True:
        batch, n_bytes = [], 0
        for excerpt in excerpts:
            batch.append(excerpt)
            n_bytes += len(excerpt[-1])
            if n_bytes >= _EXCERPT_BATCH_BYTES or len(batch) >= _RANGES_PER_BATCH:
                break
        if not batch:
            return
        yield pa.record_batch(list(map(pa.array, zip(*batch, strict=True))), names)


def _iter_unverified_chunks(
    excerpts: Iterator[tuple], width: int, sure: list[tuple]
) -> Iterator[SymbolChunk]:
    """Yield the symbols of each unverified range.

    Confirmed ranges are appended to `sure`, and iteration stops once it holds a full batch.
    """
    for doc, variant, start, length, is_confirmed, payload in excerpts:
        if is_confirmed:
            sure.append((doc, variant, start, length, True))
            if len(sure) >= _RANGES_PER_BATCH:
                return
        else:
            symbol_bytes = len(payload) // (length + width - 1)
            yield SymbolChunk(
                doc, variant, start, np.frombuffer(payload, f"u{symbol_bytes}")
            )


def _deduplicate_windows(
    windows: np.ndarray, within_documents: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrences of the windows, and confirmed ranges for their duplicates."""
    candidates = find_duplicate_candidates(windows["low"])
    sort_keys = [
        windows[name][candidates] for name in ("start", "variant", "doc", "low", "high")
    ]
    order = candidates[np.lexsort(sort_keys)]
    ordered = windows.take(order)
    is_new_fingerprint = is_group_start(ordered["high"], ordered["low"])
    is_new_document = is_new_fingerprint | is_group_start(
        ordered["doc"], ordered["variant"]
    )
    is_new_location = is_new_document | is_group_start(ordered["start"])
    is_new_occurrence = is_new_location if within_documents else is_new_document
    is_duplicate = group_start_indexes(is_new_occurrence) > group_start_indexes(
        is_new_fingerprint
    )
    is_earliest = np.ones(len(windows), bool)
    is_earliest[order] = is_new_location & ~is_duplicate
    duplicates = windows.take(np.sort(order[is_duplicate]))
    return windows.compress(is_earliest), merge_ranges(
        make_ranges(duplicates, 1, sure=True)
    )
