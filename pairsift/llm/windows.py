"""Vectorised sliding windows over many texts. A text's symbols are its bytes or word hashes."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash

# The fields that locate the start of a window.
LOCATION_FIELDS = [("doc", "<i8"), ("variant", "<i8"), ("start", "<i4")]

# Odd multipliers with well-mixed bits, one for each of two independent hashes.
_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_HASH_BATCH_SIZE = 2**17


class SymbolChunk(NamedTuple):
    """Consecutive symbols of a document, beginning at offset `start`."""

    doc: int
    variant: int
    start: int
    symbols: np.ndarray


class SymbolBuffer:
    """Chunks concatenated so that one array operation processes all their windows."""

    def __init__(self, chunks: list[SymbolChunk], width: int):
        docs, variants, starts, symbols = zip(*chunks, strict=True)
        self.symbols = np.concatenate(symbols)
        self._width = width
        self._ends = np.cumsum([len(part) for part in symbols])
        self._docs = np.array(docs, np.int64)
        self._variants = np.array(variants, np.int64)
        self._shifts = np.array(starts) - np.append(0, self._ends[:-1])

    def is_window(self) -> np.ndarray:
        """Return a mask of the buffer's windows that lie within a single chunk."""
        is_inside = np.ones(len(self.symbols) - self._width + 1, bool)
        is_inside[(self._ends[:-1, None] - np.arange(1, self._width)).ravel()] = False
        return is_inside

    def records(self, positions: np.ndarray, dtype: np.dtype) -> np.ndarray:
        """Build records whose ``LOCATION_FIELDS`` map buffer positions to document locations."""
        chunk_ids = np.searchsorted(self._ends, positions, side="right")
        records = np.zeros(len(positions), dtype)
        records["doc"], records["variant"] = (
            self._docs[chunk_ids],
            self._variants[chunk_ids],
        )
        records["start"] = positions + self._shifts[chunk_ids]
        return records


def iter_symbol_buffers(
    chunks: Iterable[SymbolChunk], width: int, size: int = 2**19
) -> Iterator[SymbolBuffer]:
    """Yield buffers of about `size` symbols that cover every window once, splitting long chunks."""
    pending, n_symbols = [], 0
    for doc, variant, start, symbols in chunks:
        for offset in range(0, len(symbols) - width + 1, size):
            part = symbols[offset : offset + size + width - 1]
            pending.append(SymbolChunk(doc, variant, start + offset, part))
            n_symbols += len(part)
            if n_symbols >= size:
                yield SymbolBuffer(pending, width)
                pending, n_symbols = [], 0
    if pending:
        yield SymbolBuffer(pending, width)


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every window by repeated doubling. The two ranges being combined may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray, lane: int = 0) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) * _MULTIPLIERS[lane]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MULTIPLIERS[lane]
    return mixed


def word_hashes(text: bytes) -> np.ndarray:
    """Split `text` on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def in_words(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Replace the text in the third field of each row with a 64-bit hash of each word."""

    def hash_batch(batch: list[tuple]) -> Iterator[tuple]:
        for row, hashes in zip(
            batch, _hash_words([row[2] for row in batch]), strict=True
        ):
            yield *row[:2], hashes, *row[3:]

    pending, n_bytes = [], 0
    for row in rows:
        pending.append(row)
        n_bytes += len(row[2]) + 1
        if n_bytes >= _HASH_BATCH_SIZE:
            yield from hash_batch(pending)
            pending, n_bytes = [], 0
    if pending:
        yield from hash_batch(pending)


def _hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Split each text on ASCII whitespace and return a 64-bit hash of each word.

    Words of up to 16 bytes are read as two integers, so only longer ones need a separate hash call.
    """
    joined = b" ".join([b"", *texts, b" " * 8])
    codes = np.frombuffer(joined, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(is_space[:-1] != is_space[1:])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    u64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    hashes = mix64(
        mix64(u64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")), lane=1
    )
    over_8_bytes = np.flatnonzero(lengths > 8)
    tail_masks = _LOW_BYTE_MASKS.take(lengths[over_8_bytes] - 8, mode="clip")
    hashes[over_8_bytes] += u64_view[starts[over_8_bytes] + 8] & tail_masks
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    spans = map(
        slice,
        starts[over_16_bytes].tolist(),
        (starts[over_16_bytes] + lengths[over_16_bytes]).tolist(),
    )
    words = map(joined.__getitem__, spans)
    hashes[over_16_bytes] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    hashes = mix64(mix64(hashes) + lengths.astype(np.uint64), lane=1)

    ends = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in texts])
    ).tolist()
    return list(map(hashes.__getitem__, map(slice, [0, *ends], ends)))


def window_hashes(symbols: np.ndarray, width: int, lane: int = 0) -> np.ndarray:
    """Return a 64-bit hash of every window. The two lanes together form a 128-bit fingerprint."""
    hashes = rolling_reduce(
        symbols, width, lambda left, right: mix64(left, lane) + right
    )
    return mix64(hashes, lane)


def find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the ascending indexes of all duplicate hashes, with rare false positives.

    Each hash drops its highest bits so that its index can be packed into the same integer, since
    a plain sort is several times faster than an argsort.
    """
    n_bits = np.uint64(len(hashes).bit_length())
    packed = np.sort((hashes << n_bits) | np.arange(len(hashes), dtype=np.uint64))
    duplicates = packed[in_duplicate_group(is_group_start(packed >> n_bits))]
    return np.sort(duplicates - (duplicates >> n_bits << n_bits)).astype(np.int64)


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted rows that differ from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def group_start_indexes(is_start: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row in its group."""
    return np.flatnonzero(is_start)[np.cumsum(is_start) - 1]


def in_duplicate_group(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group has more than one row."""
    return ~(is_start & np.roll(is_start, -1))
