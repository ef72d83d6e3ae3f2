"""Test the built-in queries on the sample tables against results computed without Spark."""

import struct
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from pairsift.llm import queries, queries_sql
from pairsift.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.comparing import assert_matches_sql, assert_same_rows, data_folder
from tests.llm import brute_force
from tests.llm.samples import load_rows, load_documents
from tests.llm.test_packing import count_sequences


def run(query, spark, scale="sf0.001"):
    return query(spark, data_folder(scale)).collect()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(
    "name", ["dedup_passages", "nearest_embeddings", "quality_verdicts"]
)
def test_query_matches_reference_sql(spark, name):
    data_dir = data_folder("sf0.01")
    result = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), data_dir)


def test_pack_documents(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in load_documents("sf0.01"):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, index, start, len(piece), zlib.crc32(pack_token_ids(piece)))
            )
    rows = run(queries.pack_documents, spark, "sf0.01")
    assert_same_rows([row[:5] for row in rows], expected)
    n_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert n_sequences <= sum(row.length for row in rows) // 4096 + 2


def test_dedup_passages(spark):
    expected = []
    for (doc_id, text), retained in brute_force.kept_words(
        load_documents("sf0.01"), 13
    ).items():
        n_words = len(brute_force.split_words(text))
        digest = sha256(" ".join(retained).encode())
        expected.append((doc_id, n_words, n_words - len(retained), digest.hexdigest()))
    assert_same_rows(run(queries.dedup_passages, spark, "sf0.01"), expected)


def test_dedup_byte_strings(spark):
    expected = []
    for (doc_id, text), spans in brute_force.removed_bytes(
        load_documents("sf0.01"), 100
    ).items():
        size = len(text.encode())
        retained = brute_force.remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                sha256(retained).hexdigest(),
            )
        )
    assert_same_rows(run(queries.dedup_byte_strings, spark, "sf0.01"), expected)


def test_nearest_embeddings(spark):
    vectors = {
        r["vec_id"]: np.floor(64 * np.array(r["embedding"]))
        for r in load_rows("embeddings")
    }
    expected = []
    for query in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        top_k = sorted(
            (-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query
        )[:20]
        expected += [
            (query, rank + 1, i, -score) for rank, (score, i) in enumerate(top_k)
        ]
    assert_same_rows(run(queries.nearest_embeddings, spark), expected)


def test_section_token_counts(spark):
    encoding = brute_force.tiktoken_encoding(
        read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    totals = Counter()
    for row in run(queries.section_token_counts, spark):
        totals[row.doc_id] += row.n_tokens
    assert totals == {
        i: len(encoding.encode_ordinary(text)) for i, text in load_documents()
    }


def test_toxicity_scores_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["toxic"] for row in load_rows("labels", "sf0.1")}
    rows = run(queries.toxicity_scores, spark, "sf0.1")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 0] > 99 * confusion[0, 1]


def test_quality_verdicts(spark):
    rows = run(queries.quality_verdicts, spark, "sf0.01")
    expected = [
        (i, *brute_force.quality_counts(text)) for i, text in load_documents("sf0.01")
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    labels = {row["doc_id"]: row["quality"] for row in load_rows("labels", "sf0.01")}
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or row.n_repeat_words > row.n_words / 2
        )
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))


def test_simhash_groups(spark):
    hashes = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in load_documents()
    }
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    component_ids = brute_force.least_reachable(list(hashes), edges)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in hashes.items()
    ]
    assert_same_rows(run(queries.simhash_groups, spark), expected)


def test_bpe_round_trip(spark):
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoding = brute_force.tiktoken_encoding(ranks)
    expected = []
    for doc_id, text in load_documents():
        ids = encoding.encode_ordinary(text)
        digests = [
            sha256(content).hexdigest()
            for content in (pack_token_ids(ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(run(queries.bpe_round_trip, spark), expected)
