import pytest

from pairsift.llm.parcels import FAN_OUT_CONF
from pairsift.llm.suffix_store import StoredSuffixIndex
from pairsift.sources.versions import VersionedTables
from tests.comparing import list_file_mtimes
from tests.faults import Stop, stopping_at
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    overlapping_documents,
)


def open_index(
    spark, index_dir, expected_bytes=10**6, min_bytes=100
) -> StoredSuffixIndex:
    return StoredSuffixIndex(spark, str(index_dir), expected_bytes, min_bytes)


def check(spark, index_dir, docs):
    expected = brute_force.removed_bytes(docs, 100)
    rows = (
        open_index(spark, index_dir)
        .remove_repeats(make_documents_df(spark, docs, clashing=True))
        .collect()
    )
    assert len(rows) == len(docs)
    assert {
        (row.doc_id, row.text): list(map(tuple, row.removed_spans)) for row in rows
    } == expected
    assert any(expected.values())


def test_incremental_appends_across_runs_match_brute_force(spark, tmp_path, configure):
    docs = edge_case_documents() + overlapping_documents(3, n_docs=40)
    open_index(spark, tmp_path).append(make_documents_df(spark, docs[::4]))
    configure(FAN_OUT_CONF, 3)
    for batch in (1, 2):
        open_index(spark, tmp_path, expected_bytes=10**9).append(
            make_documents_df(spark, docs[batch::4])
        )

    index = open_index(spark, tmp_path)
    level0_mtimes = list_file_mtimes(tmp_path / "level0")
    index.append(make_documents_df(spark, docs[3::4]))
    assert [level.n_batches for level in index.levels] == [2, 1, 1]
    assert list_file_mtimes(tmp_path / "level0") == level0_mtimes
    check(spark, tmp_path, docs)


def test_interrupted_empty_and_replayed_batches_do_not_change_results(spark, tmp_path):
    docs = overlapping_documents(4, n_docs=20)
    open_index(spark, tmp_path).append(make_documents_df(spark, docs[:12]))
    open_index(spark, tmp_path).append(make_documents_df(spark, []))
    with stopping_at(VersionedTables, "commit"), pytest.raises(Stop):
        open_index(spark, tmp_path).append(
            make_documents_df(spark, [(-100, docs[0][1])])
        )
    open_index(spark, tmp_path).append(make_documents_df(spark, docs))
    check(spark, tmp_path, docs)
    with pytest.raises(ValueError, match="100 bytes"):
        open_index(spark, tmp_path, min_bytes=50)


def test_missing_index_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_index(spark, tmp_path).remove_repeats(make_documents_df(spark, []))
