from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pairsift.llm.packing import assemble_sequences, pack_pieces
from pairsift.llm.packing_plan import linear_grouping
from pairsift.llm.pieces import tokenize_into_pieces
from pairsift.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import make_documents_df, edge_case_documents


def count_sequences(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Count sequences, asserting (sequence, offset, length) placements have no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 40), max_size=20),
    st.sampled_from([0.1, 0.25, 0.42, 1]),
    st.integers(1, 12),
)
def test_linear_grouping_produces_valid_plan(counts, small_share, n_groups):
    plan = linear_grouping(counts, 50, small_share, n_groups)
    lengths = sorted(Counter(counts).elements(), reverse=True)
    placements = zip(*plan.locate(np.arange(len(lengths))), lengths, strict=True)
    assert count_sequences(list(placements), 50) == plan.n_sequences


def test_linear_grouping_beats_best_fit_worst_case():
    counts = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert linear_grouping(counts, 100, small_share=1, n_groups=5).n_sequences == 11_000
    assert linear_grouping(counts, 100, small_share=0.2, n_groups=5).n_sequences == 9000


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**13 // (200 + length) ** 2 for length in range(1, 4097)}
    plan = linear_grouping(counts, 4096, 1 / 3, 128)
    assert len(plan.placements) < 30_000
    assert (
        plan.n_sequences
        < 1.002 * sum(length * n for length, n in counts.items()) / 4096
    )


def test_preserves_extra_map_columns(spark):
    rows = [(1, 0, 5, {"copy": copy}) for copy in range(4)]
    schema = "doc_id long, piece int, length long, tags map<string, int>"
    packed = pack_pieces(spark.createDataFrame(rows, schema), 10).collect()
    assert sorted(row.tags["copy"] for row in packed) == [0, 1, 2, 3]
    assert (
        count_sequences(
            [(row.sequence_id, row.offset, row.length) for row in packed], 10
        )
        == 2
    )


def test_skewed_lengths_duplicate_rows_and_invalid_lengths(spark):
    rows = [(i, 0, 7 if i % 3 else i % 20 + 1, "own", "old") for i in range(300)]
    rows += [(None, None, 5, "own", "old")] * 3 + [
        (1, 0, n, "own", "old") for n in (None, 0, 21)
    ]
    schema = "doc_id long, piece int, length long, rank string, offset string"
    packed = pack_pieces(spark.createDataFrame(rows, schema), 20).collect()
    assert Counter(row[:4] for row in packed) == Counter(row[:4] for row in rows)
    assert {row.length for row in packed if row.sequence_id is None} == {None, 0, 21}
    placements = [
        (r.sequence_id, r.offset, r.length) for r in packed if r.offset is not None
    ]
    count_sequences(placements, 20)


@pytest.mark.parametrize("by_word", [False, True])
def test_sequences_preserve_all_document_tokens(spark, by_word):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = [
        *edge_case_documents(),
        (20, "a " * 63),
        (21, "a " * 64),
        (22, "x<|endoftext|>y ́z"),
    ]
    expected = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, i // 64, *ids[i : i + 64]) for i in range(0, len(ids), 64)
        )

    pieces = tokenize_into_pieces(
        make_documents_df(spark, docs, clashing=True), path, 1, 64, by_word
    )
    actual = Counter()
    for sequence in assemble_sequences(pack_pieces(pieces, 64)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 64
        actual.update(
            (p.doc_id, p.piece, *ids[p.offset :][: p.length]) for p in sequence.pieces
        )
    assert actual == expected


def test_empty_table(spark):
    pieces = tokenize_into_pieces(
        make_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 1, 64
    )
    assert pack_pieces(pieces, 64).isEmpty()
