"""String interning and per-string memoization across Arrow batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa


class StringInterner:
    """Indexes distinct strings in first-seen order, with a few bytes of overhead per string."""

    def __init__(self) -> None:
        self.known = pa.array([], pa.string())

    def add(self, strings: pa.StringArray) -> tuple[pa.Int32Array, pa.StringArray]:
        """Intern `strings`, returning their indices and the newly added strings."""
        n_known = len(self.known)
        encoded = pa.concat_arrays([self.known, strings]).dictionary_encode()
        self.known = encoded.dictionary
        return encoded.indices[n_known:], self.known[n_known:]


class ListCache:
    """Caches the integer list that the vectorized function `expand` returns for each string."""

    def __init__(self, expand: Callable[[pa.StringArray], pa.ListArray]):
        self._expand = expand
        self._numbers = StringInterner()
        self._lists = pa.array([], pa.list_(pa.int32()))

    @property
    def n_bytes(self) -> int:
        return self._numbers.known.nbytes + self._lists.nbytes

    def concatenate(self, rows: pa.ListArray) -> pa.ListArray:
        """Expand the strings in each row and concatenate the resulting lists."""
        indices, new_strings = self._numbers.add(rows.values)
        self._lists = pa.concat_arrays([self._lists, self._expand(new_strings)])
        return concatenate_lists(
            self._lists, pa.ListArray.from_arrays(rows.offsets, indices)
        )

    def forget_half(self) -> None:
        """Evict the newer half of the cache, since frequent strings tend to be seen early."""
        half = len(self._lists) // 2
        self._numbers.known, self._lists = (
            self._numbers.known[:half],
            self._lists[:half],
        )


def concatenate_lists(lists: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """Concatenate the entries of `lists` selected by each row of `indices`."""
    selected = lists.take(indices.flatten())
    offsets = indices.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        selected.offsets.to_numpy()[offsets - offsets[0]], selected.values
    )


def packed_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize the ids between consecutive offsets as little-endian uint32 values."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
