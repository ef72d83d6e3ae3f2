import numpy as np
import pytest
import xxhash

from pairsift.llm import repeats
from pairsift.llm.documents import KeyedDocuments
from pairsift.llm.parcels import (
    ShuffleBlock,
    Route,
    compress_records,
    decompress_records,
)
from pairsift.llm.repeats import RANGE, merge_ranges
from pairsift.llm.substring_dedup import remove_repeated_passages
from pairsift.llm.suffix_dedup import SuffixIndex, remove_repeated_strings
from pairsift.llm.windows import (
    LOCATION_FIELDS,
    SymbolChunk,
    in_words,
    find_duplicate_candidates,
    iter_symbol_buffers,
)
from pairsift.plans.limits import TASK_BYTES
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    overlapping_documents,
)


def check_passages(spark, docs, width, clashing=False):
    expected = brute_force.kept_words(docs, width)
    rows = remove_repeated_passages(
        make_documents_df(spark, docs, clashing), width
    ).collect()
    assert len(rows) == len(docs)
    for row in rows:
        words = brute_force.split_words(row.text)
        retained = expected[row.doc_id, row.text]
        assert brute_force.split_words(row.kept_text) == retained
        assert (row.n_words, row.n_removed) == (len(words), len(words) - len(retained))
        assert row.n_removed or row.kept_text == (row.text or "")
    return rows


def check_strings(spark, docs, width, n_batches=4, clashing=False):
    expected = brute_force.removed_bytes(docs, width)
    rows = remove_repeated_strings(
        make_documents_df(spark, docs, clashing), width, n_batches
    ).collect()
    assert len(rows) == len(docs)
    for row in rows:
        spans = expected[row.doc_id, row.text]
        assert list(map(tuple, row.removed_spans)) == spans
        assert row.kept_bytes == brute_force.remove_spans(row.text, spans)
        assert row.n_bytes - row.n_removed == len(row.kept_bytes)
    return rows


@pytest.mark.parametrize(
    ("width", "vocabulary"), [(13, 5000), (13, 2), (4, 12), (1, 5000)]
)
def test_passage_dedup_matches_brute_force(spark, width, vocabulary):
    rows = check_passages(
        spark, overlapping_documents(width, vocabulary=vocabulary), width
    )
    assert any(0 < row.n_removed < row.n_words for row in rows)


def test_passage_dedup_respects_min_length_at_every_alignment(spark):
    source = [f"s{i}" for i in range(400)]
    docs = [(0, " ".join(source))]
    for i in range(14):
        docs.append(
            (i + 1, " ".join([*[f"d{i}"] * (i % 5), *source[22 * i :][: 12 + i // 7]]))
        )
    removed = {row.doc_id: row.n_removed for row in check_passages(spark, docs, 13)}
    assert [removed[i + 1] for i in range(14)] == [0] * 7 + [13] * 7


@pytest.mark.parametrize(
    ("width", "vocabulary", "n_batches"),
    [(100, 5000, 7), (100, 2, 3), (40, 30, 2), (9, 5000, 1)],
)
def test_string_dedup_matches_brute_force(spark, width, vocabulary, n_batches):
    rows = check_strings(
        spark, overlapping_documents(width, vocabulary=vocabulary), width, n_batches
    )
    assert any(0 < row.n_removed < row.n_bytes for row in rows)


def test_string_dedup_removes_self_overlapping_repeats(spark):
    rows = check_strings(
        spark, [(1, "a" * 100), (2, "b" * 101), (3, "cd" * 60)], 100, n_batches=2
    )
    assert {row.doc_id: row.kept_bytes for row in rows} == {
        1: b"a" * 100,
        2: b"b",
        3: b"cd",
    }


@pytest.mark.parametrize(
    ("check", "width"), [(check_passages, 13), (check_strings, 100)]
)
class TestBothOperators:
    def test_edge_case_rows_and_column_name_collisions(self, spark, check, width):
        rows = check(spark, edge_case_documents(), width, clashing=True)
        assert {
            row[name] for row in rows for name in ("doc", "variant", "spans", "a.b")
        } == {"own"}

    def test_frequent_passage_across_many_shards(
        self, spark, many_shards, check, width
    ):
        footer = " ".join(f"footer{i}" for i in range(20))
        check(
            spark,
            [
                (i, f"{text} {footer} {i}")
                for i, text in overlapping_documents(7, n_docs=30)
            ],
            width,
        )

    def test_uses_multiple_passes_when_windows_exceed_input_size(
        self, spark, configure, monkeypatch, check, width
    ):
        plans, plan_passes = [], repeats._plan_passes

        def plan_with_half_budget(spark, n_records, budget):
            plans.append((budget, plan_passes(spark, n_records, 10 * n_records)))
            return plans[-1][1]

        configure(TASK_BYTES, 1)
        monkeypatch.setattr(repeats, "_plan_passes", plan_with_half_budget)
        docs = overlapping_documents(5, n_docs=30)
        check(spark, docs, width)
        n_bytes = sum(len(text.encode()) for _, text in docs)
        assert [(budget, n_passes) for budget, (n_passes, _) in plans] == [(n_bytes, 2)]

    def test_empty_table(self, spark, check, width):
        assert check(spark, [], width) == []


def test_index_levels_merge_in_powers_of_two(spark):
    texts = KeyedDocuments.of(
        make_documents_df(spark, overlapping_documents(1, n_docs=5))
    ).texts()
    index = SuffixIndex(spark, 100, expected_bytes=1000)
    sizes = []
    for _ in range(6):
        index.add(texts)
        sizes.append([level.n_batches for level in index.levels])
    assert sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1]]


def test_symbol_buffers_contain_each_window_exactly_once():
    chunks = [
        SymbolChunk(doc, 0, 5, np.arange(size))
        for doc, size in enumerate([2, 3, 25, 0, 9])
    ]
    locations = [
        (doc, start)
        for buffer in iter_symbol_buffers(chunks, width=3, size=8)
        for doc, _, start in buffer.records(
            np.flatnonzero(buffer.is_window()), np.dtype(LOCATION_FIELDS)
        )
    ]
    assert locations == [
        (c.doc, 5 + i) for c in chunks for i in range(len(c.symbols) - 2)
    ]


def test_word_hashes_are_consistent_and_distinct_and_only_long_words_use_xxhash(
    monkeypatch,
):
    calls, digest = [], xxhash.xxh3_64_intdigest
    monkeypatch.setattr(
        xxhash, "xxh3_64_intdigest", lambda w: calls.append(w) or digest(w)
    )
    # Synthetic words that differ by a single byte, which may be NUL or invalid UTF-8.
    infixes = (b"", b"b", b"\0", b"\xff")
    words = [
        b"a" * i + byte + b"a" * j
        for i in range(19)
        for j in range(19)
        for byte in infixes
    ]
    texts = [
        b"",
        b" ".join(words),
        b" \t",
        b"a",
        b"\r\n\x0b\x0c".join(words * 5),
        b"",
        b"b ",
    ]
    hashed = list(in_words((doc, 0, text, "more") for doc, text in enumerate(texts)))
    assert [(row[0], row[3]) for row in hashed] == [
        (doc, "more") for doc in range(len(texts))
    ]
    pairs = {
        p
        for row in hashed
        for p in zip(texts[row[0]].split(), row[2].tolist(), strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert min(map(len, calls)) == 17


def test_duplicate_candidates_exclude_unique_hashes():
    hashes = np.array([7, 2**64 - 1, 3, 7, 0, 2**64 - 1, 7], np.uint64)
    assert find_duplicate_candidates(hashes).tolist() == [0, 1, 3, 5, 6]
    assert (
        find_duplicate_candidates(hashes[:3]).tolist()
        == find_duplicate_candidates(hashes[:0]).tolist()
        == []
    )


def test_ranges_merge_only_with_same_document_and_certainty():
    ranges = [
        (1, 0, 4, 2, True),
        (1, 0, 0, 4, True),
        (1, 0, 1, 1, True),
        (1, 0, 7, 1, True),
    ]
    unrelated_ranges = [(1, 0, 2, 9, False), (2, 0, 8, 1, True)]
    merged = merge_ranges(np.array(ranges + unrelated_ranges, RANGE)).tolist()
    assert sorted(merged) == sorted(
        [(1, 0, 0, 6, True), (1, 0, 7, 1, True), *unrelated_ranges]
    )


def test_shuffle_routes_records_to_same_shard_from_any_sender():
    records = np.array([(doc, -doc, doc % 7, 1, True) for doc in range(200)], RANGE)
    assert (
        decompress_records(
            [ShuffleBlock(0, "range", compress_records(records))], RANGE
        ).tolist()
        == records.tolist()
    )
    route = Route("range", RANGE, lambda rows: rows["doc"], fan_out=3, n_steps=3)
    for sender in (0, 5):
        blocks = route.send(records, sender)
        assert len(blocks) == 3
        for step in (2, 3):
            blocks = [
                out
                for b in blocks
                for out in route.send(decompress_records([b], RANGE), b.shard, step)
            ]
        shard_by_doc = {
            doc: b.shard
            for b in blocks
            for doc in decompress_records([b], RANGE)["doc"].tolist()
        }
        assert shard_by_doc == {doc: doc % 27 for doc in range(200)}
