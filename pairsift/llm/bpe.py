"""Byte-level BPE with merging and decoding implemented as Spark expressions.

Texts are pre-tokenized into words, and higher-order functions apply the merges to the bytes of each
distinct word. A bounded list of common words is encoded once for the whole corpus; other words are
encoded once per partition they occur in. Each text's token ids are then assembled from those of its
words. Texts are never shuffled, so neither frequent words nor a growing vocabulary overload a task.
"""

import base64
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    desc,
    element_at,
    explode,
    flatten,
    get,
    lit,
    map_from_arrays,
    octet_length,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

from pairsift.functions.columns import ColumnOrName, nested_literal
from pairsift.llm.bpe_words import (
    PreTokenizer,
    to_byte_lists,
    merge_by_heap,
    from_byte_lists,
)
from pairsift.llm.documents import text_of
from pairsift.llm.memo import concatenate_lists, packed_ids
from pairsift.llm.split_rules import SplitRules, split_rules
from pairsift.llm.workers import ship_package, slice_by_bytes
from pairsift.plans.staging import stage

_SPLIT_SCHEMA = "doc_ids array<long>, texts array<array<int>>, n_known int, new_words array<array<int>>"
_OUTPUT_SCHEMA = "doc_id long, ids array<int>, packed_ids binary"

# Each slice scans all known words, so a batch from `limit_arrow_batch_bytes` should fit in one.
_SLICE_BYTES = 5 * 2**20
_CACHE_BYTES = 32 * 2**20

# Bytes of text to sample per requested common word.
_SAMPLED_BYTES_PER_WORD = 80

# Spark map lookups are linear scans, so the merges are bucketed into a prime number of small maps.
_N_MAPS = 32_749

# Each part of a word is a long with three bit fields: the rank of its merge with the previous part,
# its position and its token id. The minimum is therefore the next to merge, leftmost on ties.
_FIELD_BITS = 20
_FIELD_MASK = 2**_FIELD_BITS - 1
_NO_TOKEN = _FIELD_MASK
_UNMERGEABLE = _NO_TOKEN << 2 * _FIELD_BITS


def encode(
    docs: DataFrame, ranks: dict[bytes, int], max_common_words: int = 200_000
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` and ``packed_ids`` (little-endian 32-bit).

    The ids match tiktoken's for the same ranks and the standard split pattern, without special
    tokens. Null and empty texts produce no ids. Texts and words are never truncated. Rows with null
    or duplicate document ids are preserved, other columns are ignored, and empty input returns no
    rows.

    :param max_common_words: maximum number of words to pre-encode and broadcast. Affects
        performance only.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for every byte")
    if max(ranks.values()) >= _NO_TOKEN:
        raise ValueError(f"ranks must lie below {_NO_TOKEN}")
    ship_package(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast
    ranks_bc = broadcast(ranks)
    rules = split_rules()
    word_ids = merge_words("new_words", ranks)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs))

    def split_texts(df: DataFrame, known_words: pa.StringArray) -> DataFrame:
        words_bc = broadcast(known_words)
        return df.mapInArrow(
            lambda batches: _pretokenize(
                batches, ranks_bc.value, rules, words_bc.value
            ),
            _SPLIT_SCHEMA,
        )

    sample_df = split_texts(
        _sample_texts(texts, max_common_words), pa.array([], pa.string())
    )
    # Staging keeps the large literal out of the plans that AQE re-optimizes after each shuffle.
    staged_words = stage(_commonest(sample_df, max_common_words))
    common_words = staged_words.rows.select("word", word_ids[0].alias("ids")).toArrow()
    staged_words.free()
    common_ids_bc = broadcast(
        common_words["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    )
    return (
        split_texts(texts, from_byte_lists(common_words["word"].combine_chunks()))
        .withColumn("new_words", word_ids)
        .mapInArrow(
            lambda batches: _assemble_token_ids(batches, common_ids_bc.value),
            _OUTPUT_SCHEMA,
        )
    )


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Decode token ids to bytes. Null and unknown ids are skipped; a null array returns null."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    base64_tokens = [
        _encode_base64(tokens_by_rank.get(rank, b""))
        for rank in range(max(tokens_by_rank) + 1)
    ]
    # array_join only accepts strings. Casts between string and binary neither copy nor validate.
    vocab = nested_literal(base64_tokens, "array<binary>").cast("array<string>")
    return array_join(transform(ids, lambda rank: get(vocab, rank)), "").cast("binary")


def merge_words(words: ColumnOrName, ranks: dict[bytes, int]) -> Column:
    """Return the token ids for an array of words, each a non-empty array of byte values."""
    byte_ids = nested_literal(
        [ranks[bytes([byte])] for byte in range(256)], "array<long>"
    )
    # A word in the vocabulary encodes to one token, even if no sequence of merges produces it.
    unreachable_tokens = [
        token for token in ranks if len(merge_by_heap(token, ranks)) > 1
    ]
    whole_word_ids = map_from_arrays(
        nested_literal(list(map(list, unreachable_tokens)), "array<array<int>>"),
        nested_literal(
            [[ranks[token]] for token in unreachable_tokens], "array<array<int>>"
        ),
    )

    def encode_word(word: Column, merges: Column) -> Column:
        ids = transform(word, lambda byte: byte_ids[byte])
        return coalesce(
            whole_word_ids[word], _bind(ids, lambda ids: _apply_merges(ids, merges))
        )

    return _bind(
        _build_rank_maps(ranks),
        lambda merges: transform(words, lambda w: encode_word(w, merges)),
    )


def _build_rank_maps(ranks: dict[bytes, int]) -> Column:
    """Build a literal of bucketed maps from each mergeable pair's packed ids to its merge rank."""
    buckets = [{} for _ in range(_N_MAPS)]
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            if token[:split_at] in ranks and token[split_at:] in ranks:
                key = ranks[token[:split_at]] << _FIELD_BITS | ranks[token[split_at:]]
                buckets[key % _N_MAPS][key] = rank
    return nested_literal(buckets, "array<map<string, long>>").cast(
        "array<map<long, long>>"
    )


def _apply_merges(ids: Column, merges: Column) -> Column:
    """Repeatedly apply the lowest-ranked merge, up to ``size(ids) - 1`` times."""

    def get_rank_field(left: Column, right: Column) -> Column:
        rank = _bind(
            _pack_fields(_shift_fields_left(left), right),
            lambda key: merges[key % _N_MAPS][key],
        )
        return coalesce(_shift_fields_left(rank, fields=2), lit(_UNMERGEABLE))

    def merge_at(
        parts: Column, min_part: Column, index: Column, token_id: Column
    ) -> Column:
        prev_part = element_at(parts, index - 2)
        next_part = parts[index]
        position = min_part.bitwiseAND(_FIELD_MASK << _FIELD_BITS)
        merged = _pack_fields(
            get_rank_field(_extract_token_id(prev_part), token_id), position, token_id
        )
        updated_next = _pack_fields(
            get_rank_field(token_id, _extract_token_id(next_part)),
            next_part.bitwiseAND(~_UNMERGEABLE),
        )
        tail = F.slice(parts, index + 2, _FIELD_MASK)
        return _concat_arrays(
            F.slice(parts, 1, index - 2), array(merged, updated_next), tail
        )

    def merge_once(parts: Column, _: Column) -> Column:
        def merge_min_part(min_part: Column) -> Column:
            index = array_position(parts, min_part)
            token_id = shiftright(min_part, 2 * _FIELD_BITS)
            merged_parts = _bind(
                index.cast("int"),
                lambda index: merge_at(parts, min_part, index, token_id),
            )
            return when(min_part < _UNMERGEABLE, merged_parts).otherwise(parts)

        return _bind(array_min(parts), merge_min_part)

    def pack_part(token_id: Column, index: Column) -> Column:
        return _pack_fields(
            get_rank_field(get(ids, index - 1), token_id),
            _shift_fields_left(index.cast("long")),
            token_id,
        )

    def unpack_ids(parts: Column) -> Column:
        return transform(
            F.slice(parts, 2, size(parts) - 2),
            lambda p: _extract_token_id(p).cast("int"),
        )

    # Pad both ends with an unmergeable sentinel so that every real part has two neighbours.
    sentinel = array(lit(_UNMERGEABLE | _NO_TOKEN))
    parts = _concat_arrays(sentinel, transform(ids, pack_part), sentinel)
    return aggregate(F.slice(ids, 2, _FIELD_MASK), parts, merge_once, unpack_ids)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Aggregating an empty array avoids allocation."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays. ``concat`` is several times slower inside a higher-order function."""
    return flatten(array(*arrays))


def _shift_fields_left(value: Column, fields: int = 1) -> Column:
    return shiftleft(value, fields * _FIELD_BITS)


def _pack_fields(*fields: Column) -> Column:
    return reduce(lambda acc, field: acc.bitwiseOR(field), fields)


def _extract_token_id(part: Column) -> Column:
    return part.bitwiseAND(_FIELD_MASK)


def _encode_base64(token: bytes) -> str:
    return base64.b64encode(token).decode()


def _sample_texts(texts: DataFrame, n_words: int) -> DataFrame:
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    return texts.sample(min(n_words * _SAMPLED_BYTES_PER_WORD / n_bytes, 1.0), seed=0)


def _commonest(df: DataFrame, n_words: int) -> DataFrame:
    """Return the words found in the most partitions, as ``word`` and a singleton ``new_words``."""
    counts = df.select(explode("new_words").alias("word")).groupBy("word").count()
    counts = counts.withColumn("lot", xxhash64("word"))
    top_words = counts.orderBy(desc("count"), "lot").limit(n_words)
    repartitioned = top_words.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.selectExpr(
        "CAST(word AS array<smallint>)", "array(word) AS new_words"
    )


def _pretokenize(
    batches: Iterator[pa.RecordBatch],
    ranks: dict[bytes, int],
    rules: SplitRules,
    known_words: pa.StringArray,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch slice: texts as word indices, and new words indexed from ``n_known``."""
    pretokenizer = PreTokenizer(ranks, rules, known_words)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            if pretokenizer.n_bytes > _CACHE_BYTES:
                pretokenizer = PreTokenizer(ranks, rules, known_words)
            n_known = len(pretokenizer.words)
            word_indices = pretokenizer.split(batch["text"][row_slice])
            columns = {
                "doc_ids": _to_single_list_array(batch["doc_id"][row_slice]),
                "texts": _to_single_list_array(word_indices),
                "n_known": pa.array([n_known], pa.int32()),
                "new_words": _to_single_list_array(
                    to_byte_lists(pretokenizer.words[n_known:])
                ),
            }
            yield pa.record_batch(columns)
            pa.default_memory_pool().release_unused()


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], word_ids: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    """Assemble each document's token ids from the output of :func:`_pretokenize`.

    Rows must arrive in their original order, with ``new_words`` already encoded as token ids.
    """
    for batch in batches:
        for doc_ids, word_indices, n_known, new_ids in zip(*batch.columns, strict=True):
            known_ids = word_ids[: n_known.as_py()]
            word_ids = pa.concat_arrays(
                [known_ids, new_ids.values.cast(known_ids.type)]
            )
            ids = concatenate_lists(word_ids, word_indices.values)
            packed = packed_ids(ids.values.to_numpy(), ids.offsets.to_numpy())
            yield pa.record_batch(
                {"doc_id": doc_ids.values, "ids": ids, "packed_ids": packed}
            )
            pa.default_memory_pool().release_unused()


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
