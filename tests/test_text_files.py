import gzip

import pytest
from pairsift.operators.features import distinct_features, line_features
from pairsift.sources.text import read_lines

SELECTION_SCHEMA = "rank long, pair_id long, src string, trg string, score double"


def make_ranked_selection(spark, n):
    """Return an unordered selection of n pairs whose src and trg hold the rank as a string."""
    df = spark.range(n).selectExpr(
        "id AS rank",
        "id AS pair_id",
        "string(id) AS src",
        "string(id) AS trg",
        "-1D * id AS score",
    )
    return df.repartition(3)


def test_read_lines_splits_only_on_cr_lf_and_crlf(spark, tmp_path):
    path = tmp_path / "odd [name] +é%20.en"
    path.write_bytes('a\r\n\nb\x85c\N{LINE SEPARATOR}d\r"e\\\t\n\n last '.encode())
    expected = ["a", "", "b\x85c\N{LINE SEPARATOR}d", '"e\\\t', "", " last "]
    assert sorted(read_lines(spark, str(path)).collect()) == list(enumerate(expected))


def test_read_lines_reads_directory_in_filename_order(spark, tmp_path):
    (tmp_path / "b.txt").write_text("long line 2\nlong line 3\n")
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"0\n1"))
    (tmp_path / "ab.txt").write_text("")
    lines = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [(index, text[-1]) for index, text in lines] == [
        (i, str(i)) for i in range(4)
    ]
