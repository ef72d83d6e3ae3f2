"""Pre-tokenization of texts into the distinct words that byte-level BPE encodes independently."""

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pairsift.llm.memo import ListCache, StringInterner
from pairsift.llm.split_rules import SplitRules

# Merging with a fold is quadratic in word length, so longer words are merged with a heap.
_MAX_FOLDED_CHARS = 128

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Also matches the UTF-8 lead bytes of all non-ASCII whitespace.
_MAY_BE_SPACE = _IS_ASCII_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


class PreTokenizer:
    """Converts texts to lists of word indices, running the split pattern once per distinct chunk."""

    def __init__(
        self, ranks: dict[bytes, int], rules: SplitRules, known_words: pa.StringArray
    ):
        self._ranks = ranks
        self._rules = rules
        self._numbers = StringInterner()
        self._numbers.known = known_words
        self._chunks = ListCache(self._split_chunks)

    @property
    def words(self) -> pa.StringArray:
        return self._numbers.known

    @property
    def n_bytes(self) -> int:
        return self.words.nbytes + self._chunks.n_bytes

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        return self._chunks.concatenate(_split_into_chunks(texts.cast(pa.string())))

    def _split_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        words, offsets = [], [0]
        patterns = self._rules.patterns_for(chunks)
        for chunk, pattern in zip(
            chunks.to_numpy(zero_copy_only=False), patterns, strict=True
        ):
            if len(chunk) <= _MAX_FOLDED_CHARS:
                words += pattern.findall(chunk)
            else:
                for word in pattern.findall(chunk):
                    use_heap = (
                        len(word) > _MAX_FOLDED_CHARS
                        and word.encode() not in self._ranks
                    )
                    words += (
                        merge_by_heap(word.encode(), self._ranks)
                        if use_heap
                        else [word]
                    )
            offsets.append(len(words))
        indices, _ = self._numbers.add(pa.array(words, pa.binary()).view(pa.string()))
        return pa.ListArray.from_arrays(offsets, indices)


def to_byte_lists(strings: pa.StringArray) -> pa.ListArray:
    """Convert each string to a list of byte values from 0 to 255."""
    offsets, data = _get_offsets_and_bytes(strings)
    return pa.ListArray.from_arrays(offsets, data.astype(np.int32))


def from_byte_lists(lists: pa.ListArray) -> pa.StringArray:
    """Convert lists of byte values to strings; the inverse of :func:`to_byte_lists`."""
    offsets = lists.offsets.to_numpy()
    data = lists.values.to_numpy().astype(np.uint8)
    return pa.StringArray.from_buffers(
        len(lists), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _get_offsets_and_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _split_into_chunks(texts: pa.StringArray) -> pa.ListArray:
    """Split texts before the last character of whitespace runs, which is always a word boundary."""
    offsets, data = _get_offsets_and_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_ASCII_SPACE[data[:-1]] & ~_MAY_BE_SPACE[data[1:]]
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32), chunks
    )


def merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Apply BPE merges to a word of any length. Re-merging a returned token leaves it unchanged."""
    prev_boundary = list(range(-1, len(word)))
    next_boundary = list(range(1, len(word) + 2))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        start = prev_boundary[boundary]
        end = next_boundary[boundary]
        if 0 < boundary < len(word) and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], boundary, start, end))

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap:
        _, boundary, start, end = heapq.heappop(heap)
        if (prev_boundary[boundary], next_boundary[boundary]) == (start, end):
            next_boundary[start], prev_boundary[end], next_boundary[boundary] = (
                end,
                start,
                0,
            )
            push_candidate(start)
            push_candidate(end)
    boundaries = (
        boundary for boundary, successor in enumerate(next_boundary) if successor
    )
    return [word[start:end] for start, end in pairwise(boundaries)]
