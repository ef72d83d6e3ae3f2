"""Byte-level substring deduplication using log-structured levels of sparse suffix arrays.

Documents are indexed in batches. Each batch's suffix array is merge-scanned against every existing
level and then added as a new level. Levels of equal size are merged, as in a binary counter, so n
batches produce about log2(n) levels.

A full suffix array would be several times larger than its text, so only suffixes at minimizers are
stored. Each window of the match length selects the suffix starting inside it whose 32-byte prefix
(``head``) has the lowest hash. Identical windows select identical prefixes, so no match is missed.
Each entry also stores a hash of its ``context``, the text covered by all windows that selected it.
Adjacent entries with the same prefix and context are a long match. If only the prefixes are equal,
the match may end nearby, so their windows are compared individually to find its boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pairsift.llm.documents import KeyedDocuments, text_as_binary
from pairsift.llm.parcels import (
    ShuffleBlock,
    Route,
    map_texts_to_blocks,
    filter_by_kind,
    compress_records,
    decompress_records,
)
from pairsift.llm.repeats import (
    gather_ranges,
    merge_ranges,
    range_route,
    make_ranges,
    find_repeated_spans,
)
from pairsift.llm.windows import (
    LOCATION_FIELDS,
    SymbolChunk,
    SymbolBuffer,
    in_duplicate_group,
    is_group_start,
    mix64,
    rolling_reduce,
    iter_symbol_buffers,
    window_hashes,
)
from pairsift.llm.workers import apply_per_text
from pairsift.plans.joins import union_all
from pairsift.plans.staging import Staged, stage_and_clean_shuffle

_HEAD_BYTES = 32
# The location fields refer to the first window that selected the suffix. An entry with zero windows
# marks a prefix seen in multiple contexts, all of which have already been reported.
_SUFFIX_DTYPE = np.dtype(
    [
        ("head", f"S{_HEAD_BYTES}"),
        ("context", "<u8"),
        *LOCATION_FIELDS,
        ("n_windows", "<i4"),
    ]
)
_LEVEL = "level"

_BUFFER_BYTES = 2**16
_SUFFIXES_PER_SORT = 2**18

_OUTPUT_SCHEMA = (
    "n_bytes long, n_removed long, removed_spans array<struct<start: int, end: int>>, "
    "kept_bytes binary"
)


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 100, n_batches: int = 4
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that have an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a lower offset
    in the same document. Occurrences may overlap and are matched on the original input. Adds
    ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal, end exclusive) and ``kept_bytes``, which
    may contain partial multi-byte characters. The result does not depend on `n_batches`.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Null
    ids sort last. Duplicate rows are treated as one document and all get the same result. Different
    texts with the same id are ordered by their xxhash64. Empty input returns no rows.
    """
    if min_bytes < 1 or n_batches < 1:
        raise ValueError("min_bytes and n_batches must be positive")
    keyed = KeyedDocuments.of(docs)
    index = SuffixIndex(docs.sparkSession, min_bytes, keyed.n_bytes)
    for batch in range(n_batches):
        index.add(keyed.texts().where(pmod(xxhash64("doc"), lit(n_batches)) == batch))
    hits = index.matches()
    index.free()
    return remove_matches(keyed, hits, min_bytes)


def remove_matches(keyed: KeyedDocuments, hits: Staged, min_bytes: int) -> DataFrame:
    """Verify `hits` from :meth:`SuffixIndex.matches`, free them, and remove the duplicate spans."""
    docs = keyed.rows
    repeats = find_repeated_spans(
        keyed, hits, _to_byte_arrays, min_bytes, within_documents=True
    )
    hits.free()
    input_cols = [text_as_binary(docs), repeats["spans"]]
    return apply_per_text(
        keyed.left_join(repeats),
        _remove_byte_spans,
        input_cols,
        _OUTPUT_SCHEMA,
        columns_of=docs,
    )


@dataclass(frozen=True)
class Level:
    """A materialized suffix array over `n_batches` batches, plus the matches found on indexing."""

    n_batches: int
    rows: DataFrame
    scratch: Staged | None = None

    @staticmethod
    def staged(n_batches: int, parcels: DataFrame) -> "Level":
        table = stage_and_clean_shuffle(parcels)
        return Level(n_batches, table.rows, table)

    def free(self) -> None:
        if self.scratch:
            self.scratch.free()


class SuffixIndex:
    """A multi-level suffix array index whose levels are co-partitioned by prefix hash.

    Batches can be added in any id order. `expected_bytes` is the total size of all batches and
    determines the number of shards.
    """

    def __init__(self, spark: SparkSession, min_bytes: int, expected_bytes: int):
        self.min_bytes = min_bytes
        self.levels: list[Level] = []
        n_suffixes = 2 * expected_bytes // (max(min_bytes - _HEAD_BYTES, 0) + 2)
        self._suffixes = Route.sized(
            spark, "suffix", _SUFFIX_DTYPE, _head_hash, n_suffixes
        )
        self._ranges = range_route(spark, n_suffixes)

    def add(self, texts: DataFrame) -> None:
        """Index a batch of (``doc``, ``variant``, ``text``) rows and record its matches."""
        self._merge_equal_levels()
        min_bytes = self.min_bytes
        suffix_route = self._suffixes
        hit_route = self._ranges

        def sort_partition(
            rows: Iterator[tuple], map_id: int
        ) -> Iterator[list[ShuffleBlock]]:
            for candidates in _iter_candidate_suffixes(rows, min_bytes):
                entries, matches = _sort_and_scan(candidates)
                yield suffix_route.send(entries, map_id) + hit_route.send(
                    matches, map_id
                )

        def scan_shard(shard: int, parcels: list[ShuffleBlock]) -> list[ShuffleBlock]:
            entries, batch_matches = _sort_and_scan(
                decompress_records(
                    filter_by_kind(parcels, suffix_route.kind), _SUFFIX_DTYPE
                )
            )
            matches = [batch_matches]
            for level in filter_by_kind(parcels, _LEVEL):
                matches.append(
                    _sort_and_scan(
                        np.concatenate(
                            [decompress_records([level], _SUFFIX_DTYPE), entries]
                        )
                    )[1]
                )
            match_blocks = filter_by_kind(parcels, hit_route.kind) + hit_route.send(
                np.concatenate(matches), shard
            )
            return [
                ShuffleBlock(shard, _LEVEL, compress_records(entries)),
                *match_blocks,
            ]

        batch = suffix_route.deliver(map_texts_to_blocks(texts, sort_partition))
        scanned = suffix_route.map_shards(
            union_all([batch, *self._stored(_LEVEL)]), scan_shard
        )
        self.levels.append(Level.staged(1, scanned))

    def matches(self) -> Staged:
        """Return confirmed and candidate duplicate window ranges per document, for all batches."""
        return gather_ranges(self._ranges, union_all(self._stored(self._ranges.kind)))

    def free(self) -> None:
        while self.levels:
            self.levels.pop().free()

    def _stored(self, kind: str) -> list[DataFrame]:
        return [level.rows.where(col("kind") == kind) for level in self.levels]

    def _merge_equal_levels(self) -> None:
        """Compact levels of equal size, cascading from the newest.

        Compaction is deferred until the next batch is added.
        """
        to_merge = self.levels[-1:]
        for level in reversed(self.levels[:-1]):
            if level.n_batches == sum(newer.n_batches for newer in to_merge):
                to_merge.append(level)
        if len(to_merge) < 2:
            return
        blocks = union_all([level.rows for level in to_merge])
        merged = self._suffixes.map_shards(blocks, _merge_shard)
        n_batches = sum(level.n_batches for level in to_merge)
        self.levels[-len(to_merge) :] = [Level.staged(n_batches, merged)]
        for level in to_merge:
            level.free()


def _merge_shard(shard: int, parcels: list[ShuffleBlock]) -> list[ShuffleBlock]:
    entries, _ = _sort_and_scan(
        decompress_records(filter_by_kind(parcels, _LEVEL), _SUFFIX_DTYPE)
    )
    return [
        ShuffleBlock(shard, _LEVEL, compress_records(entries)),
        *(p for p in parcels if p.kind != _LEVEL),
    ]


def _to_byte_arrays(rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((*row[:2], np.frombuffer(row[2], np.uint8), *row[3:]) for row in rows)


def _head_hash(suffixes: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(suffixes), np.uint64)
    for part in (
        np.array(suffixes["head"]).view(np.uint64).reshape(-1, _HEAD_BYTES // 8).T
    ):
        hashes = mix64(hashes + part)
    return hashes >> np.uint64(16)


def _iter_candidate_suffixes(
    rows: Iterator[tuple], min_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the suffix entries for `rows` in batches sized for a single sort."""
    chunks = (
        SymbolChunk(doc, variant, 0, codes)
        for doc, variant, codes in _to_byte_arrays(rows)
    )
    pending = []
    for buffer in iter_symbol_buffers(chunks, min_bytes, _BUFFER_BYTES):
        pending.append(_select_candidate_suffixes(buffer, min_bytes))
        if sum(map(len, pending)) >= _SUFFIXES_PER_SORT:
            yield np.concatenate(pending)
            pending = []
    if pending:
        yield np.concatenate(pending)


def _select_candidate_suffixes(buffer: SymbolBuffer, min_bytes: int) -> np.ndarray:
    head_bytes = min(min_bytes, _HEAD_BYTES)
    # Pack the offset into the low bits so the minimum key identifies its suffix (leftmost on ties).
    keys = window_hashes(buffer.symbols, head_bytes) & np.uint64(0xFFFFFFFF_00000000)
    keys |= np.arange(len(keys), dtype=np.uint64)
    minimizers = rolling_reduce(keys, min_bytes - head_bytes + 1, np.minimum).astype(
        np.int32
    )
    minimizers[~buffer.is_window()] = -1
    run_bounds = np.append(np.flatnonzero(is_group_start(minimizers)), len(minimizers))
    is_valid = minimizers[run_bounds[:-1]] >= 0
    starts = run_bounds[:-1][is_valid]
    ends = run_bounds[1:][is_valid]

    suffixes = buffer.records(starts, _SUFFIX_DTYPE)
    heads = sliding_window_view(buffer.symbols, head_bytes)[minimizers[starts]]
    suffixes["head"] = heads.view(f"S{head_bytes}").ravel()
    suffixes["n_windows"] = ends - starts
    spans = map(slice, starts.tolist(), (ends + min_bytes - 1).tolist())
    contexts = map(buffer.symbols.tobytes().__getitem__, spans)
    suffixes["context"] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, contexts), np.uint64
    )
    return suffixes


def _sort_and_scan(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffix array and the ranges where adjacent entries match.

    The stable sort merges presorted runs in linear time. The array is deduplicated by prefix, so
    frequent strings take no more space than rare ones.
    """
    order = np.argsort(suffixes["head"], kind="stable")
    is_new_head = is_group_start(suffixes["head"][order])
    entries = suffixes.take(order[is_new_head])

    is_shared = in_duplicate_group(is_new_head)
    candidates, group_ids = (
        suffixes.take(order[is_shared]),
        np.cumsum(is_new_head)[is_shared] - 1,
    )
    sort_keys = [
        candidates[name] for name in ("start", "variant", "doc", "n_windows", "context")
    ]
    candidates = candidates.take(np.lexsort([*sort_keys, group_ids]))
    is_new_group = is_group_start(group_ids)
    is_new_context = is_new_group | is_group_start(
        candidates["context"], candidates["n_windows"]
    )
    is_new_location = is_group_start(
        candidates["doc"], candidates["variant"], candidates["start"]
    )
    duplicates = candidates.compress(is_new_location & ~is_new_context)
    context_starts = np.flatnonzero(is_new_context)
    ambiguous_indices = context_starts[in_duplicate_group(is_new_group[context_starts])]

    entries[group_ids[is_new_group]] = candidates.compress(is_new_group)
    entries["n_windows"][group_ids[ambiguous_indices]] = 0
    unverified = candidates.take(ambiguous_indices)
    matches = np.concatenate(
        [
            make_ranges(duplicates, duplicates["n_windows"], sure=True),
            make_ranges(unverified, unverified["n_windows"], sure=False),
        ]
    )
    return entries, merge_ranges(matches.compress(matches["length"] > 0))


def _remove_byte_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, list[dict], bytes]:
    spans = spans or []
    bounds = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    output = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return len(text), len(text) - len(output), spans, output
