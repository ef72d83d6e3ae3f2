"""Multi-batch and restart tests for streams. The query tests cover single-batch runs."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from pairsift.operators.features import line_features
from pairsift.operators.selection import Setting, best_pairs
from pairsift.queries import streams, streams_sql
from pairsift.queries.common import file_features
from pairsift.sources.tables import stream_table
from pairsift.sources.versions import VersionedTables
from pairsift.streaming import selection
from pairsift.streaming.hits import (
    read_daily_hits,
    read_seed_features,
    track_daily_hits,
    track_seed_features,
)
from pairsift.streaming.selection import read_tracked_selection, track_selection
from pairsift.streaming.sinks import stream_tables
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    list_file_mtimes,
    rows_written,
)
from tests.faults import stopping_at
from tests.samples import NGRAM_LINES, TABLES, add_file, make_corpus_df, make_lines_df

STREAMED_TABLES = {
    "stream_align_lines": ["source_lines", "target_lines"],
    "stream_word_counts": ["source_lines", "target_lines"],
    "stream_seed_feature_hits": ["testset_lines"],
    "stream_daily_feature_hits": ["sentence_pairs"],
    "stream_selection": ["sentence_pairs"],
    "stream_candidate_updates": ["pair_updates"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_batching_and_restarts_do_not_change_result(spark, tmp_path, name):
    data_dir = tmp_path / "data"
    for table in TABLES.keys() - STREAMED_TABLES[name]:
        add_file(data_dir, table, TABLES[table])

    def write_batch(part):
        for table in STREAMED_TABLES[name]:
            add_file(data_dir, table, TABLES[table][part::3])

    def run_stream():
        return getattr(streams, name)(spark, str(data_dir), str(tmp_path / "out"))

    write_batch(2)
    run_stream()
    write_batch(0)
    # Fail the batch twice: once before its tables are committed, and once right after.
    for after_commit in (False, True):
        with stopping_at(VersionedTables, "commit", after=after_commit):
            with pytest.raises(StreamingQueryException, match="Stop"):
                run_stream()
    write_batch(1)
    assert_matches_sql(run_stream(), getattr(streams_sql, name.upper()), str(data_dir))


def test_each_batch_publishes_exact_selection_from_bounded_state(
    spark, awkward_dir, tmp_path
):
    features = file_features(spark, awkward_dir, "ngram_lines")
    out_dir = str(tmp_path / "out")
    reference_features = brute_force.line_features(NGRAM_LINES)
    corpus = {}
    for part in (2, 0, 1):
        rows = TABLES["sentence_pairs"][part::3]
        add_file(tmp_path, "sentence_pairs", rows)
        corpus.update({pair_id: (src, trg) for pair_id, _, src, trg, _ in rows})
        pairs = stream_table(spark, str(tmp_path), "sentence_pairs")
        track_selection(pairs, features, Setting(4), out_dir).awaitTermination()
        published_df = read_tracked_selection(spark, out_dir)
        assert_same_rows(
            published_df.collect(), brute_force.select(corpus, reference_features, 4)
        )
    n_retained = len(brute_force.scores(corpus, reference_features, cap=4))
    assert (
        stream_tables(spark, out_dir).read("contenders").count()
        == n_retained
        < len(corpus) / 2
    )
    with pytest.raises(ValueError, match="kept only 4"):
        track_selection(pairs, features, Setting(5), out_dir)


def test_small_batches_are_ranked_only_against_top_candidates(
    spark, tmp_path, monkeypatch
):
    out_dir = str(tmp_path / "out")
    corpus = {}
    ranked_counts = []
    features = line_features(make_lines_df(spark, ["a", "b"]))

    def spy_best_pairs(candidates, setting):
        ranked_counts.append(candidates.n_pairs)
        return best_pairs(candidates, setting)

    def process_and_verify_batch(pairs, budget):
        corpus.update(pairs)
        add_file(
            tmp_path, "sentence_pairs", [(i, None, *pairs[i], None) for i in pairs]
        )
        stream = stream_table(spark, str(tmp_path), "sentence_pairs")
        track_selection(
            stream, features, Setting(budget, cap=5000), out_dir
        ).awaitTermination()
        expected = brute_force.select(corpus, {("a", ""), ("b", "")}, budget, cap=5000)
        assert_same_rows(read_tracked_selection(spark, out_dir).collect(), expected)

    monkeypatch.setattr(selection, "best_pairs", spy_best_pairs)
    process_and_verify_batch(
        {i: ("ab"[i % 2], "x " * (2 + i % 9)) for i in range(2000)}, budget=5
    )
    mtimes_before = list_file_mtimes(tmp_path / "out" / "tables")
    for batch_no in range(3):
        process_and_verify_batch(
            {-1 - batch_no: ("a b", "x " * batch_no + "y")}, budget=5
        )
    assert ranked_counts[0] == 2000 and max(ranked_counts[1:]) < 250
    assert rows_written(tmp_path / "out" / "tables", mtimes_before) < 25

    # If the top candidates cannot satisfy the budget, the stream reranks all retained candidates.
    process_and_verify_batch({-9: ("a", "x")}, budget=200)
    assert ranked_counts[-1] == 2004


def test_small_batch_does_not_rewrite_pending_lines(spark, tmp_path):
    out_dir = tmp_path / "out"
    timestamp = TABLES["source_lines"][0][-1]

    def process_batch(table, line_numbers):
        add_file(
            tmp_path, table, [(1, i, f"line {i}", timestamp) for i in line_numbers]
        )
        mtimes_before = list_file_mtimes(out_dir / "tables")
        pairs = streams.stream_align_lines(spark, str(tmp_path), str(out_dir))
        return pairs.where("src = trg").count(), rows_written(
            out_dir / "tables", mtimes_before
        )

    add_file(tmp_path, "target_lines", [])
    assert process_batch("source_lines", range(1000)) == (0, 1000)
    assert process_batch("target_lines", [5, 2000]) == (1, 3)
    assert process_batch("target_lines", range(100, 700))[0] == 601
    assert stream_tables(spark, str(out_dir)).read("waiting").count() == 400
    assert process_batch("source_lines", [2000, 5]) == (602, 2)


def test_seed_stream_searches_postings_without_rescanning_corpus(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    corpus = make_corpus_df(spark, {1: ("a b c", "x"), 2: ("b c", "y")})
    for line in ((0, "set", "a", None), (1, "set", "b c", None)):
        add_file(tmp_path, "testset_lines", [line])
        lines = stream_table(spark, str(tmp_path), "testset_lines")
        track_seed_features(lines, corpus, out_dir).awaitTermination()
        corpus = corpus.withColumn("src", raise_error("the texts were read again"))
    hits = read_seed_features(spark, out_dir).select("src_phrase", "n_hits")
    assert dict(hits.collect()) == {"a": 1, "b": 2, "c": 2, "b c": 2}


@pytest.mark.usefixtures("either_plan")
def test_streaming_word_counts_do_not_require_broadcast_catalog(spark, awkward_dir):
    counts = streams.stream_word_counts(spark, awkward_dir)
    assert_matches_sql(counts, streams_sql.STREAM_WORD_COUNTS, awkward_dir)


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    rows = TABLES["sentence_pairs"]
    add_file(tmp_path, "sentence_pairs", rows[:50])
    add_file(tmp_path / "later", "sentence_pairs", rows[50:])
    pairs = stream_table(spark, str(tmp_path), "sentence_pairs")
    features = file_features(spark, awkward_dir, "ngram_lines")
    query = track_daily_hits(pairs, features, out_dir, interval="1 second")
    try:
        query.processAllAvailable()
        (new_file,) = (tmp_path / "later").rglob("part-*")
        new_file.rename(tmp_path / "sentence_pairs.parquet" / "later.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert stream_tables(spark, out_dir).notes["batch_no"] == 1
    daily_hits = read_daily_hits(spark, out_dir)
    assert_matches_sql(daily_hits, streams_sql.STREAM_DAILY_FEATURE_HITS, awkward_dir)
