"""Tokenize documents and split them into pieces that fit in a training sequence."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pairsift.llm.documents import text_of
from pairsift.llm.memo import ListCache, packed_ids
from pairsift.llm.workers import ship_package, slice_by_bytes

_OUTPUT_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 8 * 2**20
_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents and return one row per piece.

    The columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    `eos_id` is appended to each document's tokens. Only documents longer than `max_tokens` are
    split, into full pieces and a remainder. Null or empty text yields one piece containing only
    `eos_id`. Every row produces its own pieces, even if its ID is null or duplicated. Other input
    columns are ignored.

    :param tokenizer_path: path to a ``tokenizers`` file. Only the driver needs access to it.
    :param by_word: cache encodings per word on each worker, which is several times faster. Only
        valid for tokenizers that drop whitespace and never merge across it.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        encode = encoder.encode_by_word if by_word else encoder.encode_whole
        for batch in batches:
            for part in slice_by_bytes(batch["text"], _SLICE_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][part],
                    encode(batch["text"][part]),
                    eos_id,
                    max_tokens,
                )

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs))
    return texts.mapInArrow(tokenize_partition, _OUTPUT_SCHEMA)


class _Encoder:
    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = ListCache(self._encode_words)

    def encode_whole(self, texts: pa.StringArray) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = (encode(text, add_special_tokens=False).ids for text in texts.to_pylist())
        return pa.array([np.array(row, np.int32) for row in ids], pa.list_(pa.int32()))

    def encode_by_word(self, texts: pa.StringArray) -> pa.ListArray:
        while self._memo.n_bytes > _CACHE_BYTES:
            self._memo.forget_half()
        return self._memo.concatenate(
            pc.ascii_split_whitespace(texts.cast(pa.string()))
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        ids, counts = [], [[0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        offsets = np.cumsum(np.concatenate(counts), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.int32)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _Encoder:
    """Return this worker's encoder, reusing it and its word cache across tasks."""
    return _Encoder(definition)


def _split_into_pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, eos_id: int, max_tokens: int
) -> pa.RecordBatch:
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    ids = np.insert(tokens.values.to_numpy(), offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    doc_indexes = np.repeat(np.arange(len(doc_lengths)), -(-doc_lengths // max_tokens))
    piece_indexes = np.arange(len(doc_indexes)) - np.searchsorted(
        doc_indexes, doc_indexes
    )
    lengths = np.minimum(
        doc_lengths[doc_indexes] - piece_indexes * max_tokens, max_tokens
    )
    columns = {
        "doc_id": doc_ids.take(doc_indexes),
        "piece": piece_indexes.astype(np.int32),
        "start": piece_indexes * max_tokens,
        "length": lengths,
        "ids": packed_ids(ids, np.append(0, np.cumsum(lengths))),
    }
    return pa.record_batch(columns)
