"""Cross-document passage deduplication using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half the minimum passage length, so every
passage contains at least one full block. The blocks form an index, which is probed with every
rolling window of the same length. Each hit is extended left and right into all passage-length
windows that contain it. Windows that also occur in an earlier document are merged into maximal
duplicate spans.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from pairsift.llm.documents import KeyedDocuments, text_as_binary
from pairsift.llm.parcels import ShuffleBlock, Route, map_texts_to_blocks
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
    in_words,
    find_duplicate_candidates,
    is_group_start,
    iter_symbol_buffers,
    window_hashes,
)
from pairsift.llm.workers import apply_per_text
from pairsift.plans.staging import Staged

# A probe that starts on a block boundary also serves as an index entry.
_PROBE_DTYPE = np.dtype([("key", "<u8"), ("is_block", "?"), *LOCATION_FIELDS])

_TYPICAL_WORD_BYTES = 6
# Keys are truncated to the bit length of the word count plus this many bits. This keeps hash
# collisions rare, and false positives are rejected when hits are extended.
_SPARE_KEY_BITS = 12

_OUTPUT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>, "
    "kept_text string"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove passages of at least `min_words` that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matches are computed on
    the original input, and repeats within a single document are kept. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (zero-based word offsets, end exclusive) and ``kept_text``,
    which preserves the whitespace after each remaining word.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Null
    ids sort last. Duplicate rows are treated as one document and all get the same result. Different
    texts with the same id are ordered by their xxhash64. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    keyed = KeyedDocuments.of(docs)
    hits = probe_blocks(keyed, min_words)
    repeats = find_repeated_spans(
        keyed, hits, in_words, min_words, within_documents=False
    )
    hits.free()
    input_cols = [text_as_binary(docs), repeats["spans"]]
    return apply_per_text(
        keyed.left_join(repeats),
        _remove_word_spans,
        input_cols,
        _OUTPUT_SCHEMA,
        columns_of=docs,
    )


def probe_blocks(docs: KeyedDocuments, min_words: int) -> Staged:
    """Return each document's candidate windows of `min_words`, extending hits in both directions.

    A probe whose key repeats within a batch of texts is always extended, and only one occurrence is
    sent to the index. This prevents frequent phrases from skewing a shard.
    """
    spark = docs.rows.sparkSession
    block_words = (min_words + 1) // 2
    n_words = docs.n_bytes // _TYPICAL_WORD_BYTES
    key_bits = min(n_words.bit_length() + _SPARE_KEY_BITS, 64)
    probe_route = Route.sized(
        spark, "probe", _PROBE_DTYPE, lambda probes: probes["key"], n_words
    )
    hit_route = range_route(spark, n_words // 2)

    def extend_hits(hits: np.ndarray) -> np.ndarray:
        left_extent = np.minimum(hits["start"], min_words - block_words)
        windows = make_ranges(hits, left_extent + 1, sure=False)
        windows["start"] -= left_extent
        return merge_ranges(windows)

    def emit_probes(rows: Iterator[tuple], map_id: int) -> Iterator[list[ShuffleBlock]]:
        chunks = (
            SymbolChunk(doc, variant, 0, words)
            for doc, variant, words in in_words(rows)
        )
        for buffer in iter_symbol_buffers(chunks, block_words):
            distinct, repeated = _deduplicate_probes(
                _rolling_probes(buffer, block_words, key_bits)
            )
            yield probe_route.send(distinct, map_id) + hit_route.send(
                extend_hits(repeated), map_id
            )

    def match_probes(probes: np.ndarray, shard: int) -> list[ShuffleBlock]:
        probes = probes.take(find_duplicate_candidates(probes["key"]))
        order, is_first, has_block = _group_by_key(probes)
        is_hit = in_duplicate_group(is_first) & has_block[np.cumsum(is_first) - 1]
        return hit_route.send(extend_hits(probes.take(np.sort(order[is_hit]))), shard)

    probes = probe_route.deliver(map_texts_to_blocks(docs.texts(), emit_probes))
    return gather_ranges(hit_route, probe_route.reduce(probes, match_probes))


def _rolling_probes(
    buffer: SymbolBuffer, block_words: int, key_bits: int
) -> np.ndarray:
    starts = np.flatnonzero(buffer.is_window())
    probes = buffer.records(starts, _PROBE_DTYPE)
    probes["key"] = window_hashes(buffer.symbols, block_words)[starts] >> np.uint64(
        64 - key_bits
    )
    probes["is_block"] = probes["start"] % block_words == 0
    return probes


def _group_by_key(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order by key, a group-start mask, and whether each group has a block."""
    order = np.argsort(probes["key"])
    is_first = is_group_start(probes["key"][order])
    return (
        order,
        is_first,
        np.logical_or.reduceat(probes["is_block"][order], np.flatnonzero(is_first)),
    )


def _deduplicate_probes(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the probes deduplicated by key, and all probes that have a duplicate key.

    The retained probe is flagged as a block if any probe with the same key is one.
    """
    candidate_indices = find_duplicate_candidates(probes["key"])
    order, is_first, has_block = _group_by_key(probes.take(candidate_indices))
    order = candidate_indices[order]
    probes["is_block"][order[is_first]] = has_block
    keep_mask = np.ones(len(probes), bool)
    keep_mask[order] = is_first
    return probes.compress(keep_mask), probes.take(
        np.sort(order[in_duplicate_group(is_first)])
    )


def _remove_word_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, list[dict], str]:
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    spans = spans or []
    bounds = [
        0,
        *(starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    output = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    n_removed = sum(span["end"] - span["start"] for span in spans)
    return len(starts) - 1, n_removed, spans, output.decode(errors="replace")
