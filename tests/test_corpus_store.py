import pytest

from pairsift import (
    update_corpus,
)
from pairsift.plans.staging import stage
from pairsift.sources import versions
from pairsift.sources.tables import SCHEMAS
from pairsift.sources.versions import VersionedTables
from tests.comparing import assert_same_rows
from tests.samples import TABLES, make_df

UPDATES = TABLES["pair_updates"]


@pytest.fixture
def files(tmp_path):
    """Write a five-line source file and a three-line target file, and return their paths."""
    corpus_dir = tmp_path / "v1.2"
    corpus_dir.mkdir()
    (corpus_dir / "c.en").write_bytes(b"a b a\r\n\r\nb  c\r\nd\r\ne")
    (corpus_dir / "c.es").write_bytes(b"x\ny\nz z\n")
    return corpus_dir / "c.en", corpus_dir / "c.es"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "store"


def update(spark, store_dir, rows):
    return update_corpus(str(store_dir), make_df(spark, rows, SCHEMAS["pair_updates"]))


def read_stored_texts(store):
    return {row.pair_id: (row.src, row.trg) for row in store.read_corpus().collect()}


def test_compaction_keeps_latest_row_per_key(spark, out, monkeypatch):
    monkeypatch.setattr(versions, "MAX_PARTS", 3)
    expected = {}
    for step in range(7):
        rows = [(None, step), (step % 3, step), (10 + step, step)]
        tables = VersionedTables(spark, out)
        tables.merge("table", make_df(spark, rows, "key long, value long"), ["key"])
        tables.commit()
        expected.update(rows)
    assert_same_rows(
        VersionedTables(spark, out).read("table").collect(), expected.items()
    )
    assert tables.obsolete()
    assert len(list((out / "table").iterdir())) <= 5
    lookup_keys = stage(make_df(spark, [(None,), (1,), (99,)], "key long"))
    assert_same_rows(
        tables.read_keys("table", lookup_keys).collect(), [(None, 6), (1, 4)]
    )


def test_truncated_manifest_falls_back_to_previous_version(spark, out):
    tables = VersionedTables(spark, out)
    for n_rows in (1, 2):
        tables.replace("table", spark.range(n_rows))
        tables.commit()
    (tables.root / "_manifest-1.json").write_text('{"version": 1, "no')
    assert VersionedTables(spark, out).read("table").count() == 1


def test_stale_writer_does_not_overwrite_committed_files(spark, out):
    stale_writer = VersionedTables(spark, out)
    other_writer = VersionedTables(spark, out)
    other_writer.replace("table", spark.range(1))
    other_writer.commit()
    with pytest.raises(FileExistsError):
        stale_writer.replace("table", spark.range(5))
    assert VersionedTables(spark, out).read("table").count() == 1
