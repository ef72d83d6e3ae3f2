import pytest

from pairsift import seed_features, trace_training_file
from pairsift.cli import main
from pairsift.jobs.growth import select_incrementally
from pairsift.jobs.requests import RequestRunner
from pairsift.jobs.tuning import Tuning, tune
from pairsift.operators.candidates import find_candidates
from pairsift.operators.matching import FeatureSet
from pairsift.operators.selection import Setting
from pairsift.queries import selections_sql
from pairsift.queries.common import (
    LANGUAGES,
    seed_candidates,
    seed_lines,
    sentence_pairs,
)
from pairsift.sources.tables import SCHEMAS, read_table
from pairsift.sources.versions import VersionedTables
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    list_file_mtimes,
    read_part_lines,
)
from tests.faults import Stop, stopping_at
from tests.samples import make_corpus_df, make_df, make_lines_df


def test_cli_builds_training_file_from_text_files(spark, tmp_path, capsys):
    pairs = [
        ("the red fox", "el zorro rojo"),
        ("a  red car", "un coche rojo"),
        ("", "nada"),
    ]
    for side, name in enumerate(("c.en", "c.es")):
        (tmp_path / name).write_text("".join(f"{pair[side]}\n" for pair in pairs))
    (tmp_path / "seed.en").write_text("the red dog .\n")
    (tmp_path / "seed.es").write_text("un coche\nnada\n")
    (tmp_path / "settings").write_text(f"--corpus={tmp_path}/corpus\n--pairs=10\n")
    select_args = ["select", str(tmp_path), f"@{tmp_path}/settings"]

    def assert_selected(corpus, seed, max_order, decay):
        (lines,) = read_part_lines(tmp_path / "training")
        ranked_fields = enumerate(line.split("\t") for line in lines)
        features = brute_force.seed_features(seed, max_order)
        expected = brute_force.select(
            dict(enumerate(corpus)), features, 10, decay=decay
        )
        assert_same_rows(
            [
                (rank, src, trg, float(score))
                for rank, (src, trg, score) in ranked_fields
            ],
            [(rank, src, trg, score) for rank, _, src, trg, score in expected],
        )

    main(["prepare", f"{tmp_path}/c.en", f"{tmp_path}/c.es", f"{tmp_path}/corpus"])
    main(["ngrams", f"{tmp_path}/seed.en", str(tmp_path)])
    main(
        [
            *select_args,
            "--lang-from=en ",
            "--lang-to= es",
            f"--features={tmp_path}/ngrams",
        ]
    )
    assert_selected(pairs, ["the red dog ."], max_order=3, decay=0.5)

    Tuning(max_order=1, decay=0.25).save(spark, str(tmp_path))
    seed_args = [f"--seed={tmp_path}/seed.es", f"--tuned={tmp_path}"]
    main([*select_args, "--lang-from=es", "--lang-to=en", *seed_args])
    assert_selected(
        [pair[::-1] for pair in pairs], ["un coche", "nada"], max_order=1, decay=0.25
    )

    main([*select_args, "--lang-from=es", "--lang-to=en", "--postings", *seed_args])
    assert_selected(
        [pair[::-1] for pair in pairs], ["un coche", "nada"], max_order=1, decay=0.25
    )

    main(
        [
            *select_args,
            "--lang-from=es",
            "--lang-to=en",
            "--lines-per-file=1",
            *seed_args,
        ]
    )
    assert list(map(len, read_part_lines(tmp_path / "training"))) == [1, 1]
    corpus_args = [f"--corpus={tmp_path}/corpus", "--lang-from=es", "--lang-to=en"]
    main(["trace", f"{tmp_path}/training", str(tmp_path), *corpus_args])
    traced_df = spark.read.parquet(f"{tmp_path}/traced.parquet")
    assert {row.line_index for row in traced_df.collect()} == {1, 2}

    with pytest.raises(SystemExit):
        main([*select_args, "--lang-from=es", "--lang-to=fr", *seed_args])
    assert "no 'es'-'fr' pairs" in capsys.readouterr().err


def test_requests_resume_after_failure_without_duplicates(spark, awkward_dir, tmp_path):
    corpus = sentence_pairs(spark, awkward_dir)
    seed = seed_lines(spark, awkward_dir)
    runner = RequestRunner(corpus, seed, LANGUAGES)
    requests_df = read_table(spark, awkward_dir, "selection_requests")
    with stopping_at(VersionedTables, "commit", call=2), pytest.raises(Stop):
        runner.run(requests_df, str(tmp_path), batch_size=3)
    mtimes_before = list_file_mtimes(tmp_path / "training" / "request_id=1")

    results_df = runner.run(requests_df, str(tmp_path))
    assert_matches_sql(results_df, selections_sql.RUN_SELECTION_REQUESTS, awkward_dir)
    assert list_file_mtimes(tmp_path / "training" / "request_id=1") == mtimes_before
    files = {
        path.name: read_part_lines(path)
        for path in (tmp_path / "training").glob("request_id=*")
    }
    line_counts = [list(map(len, files.pop(f"request_id={i}"))) for i in range(1, 7)]
    assert line_counts == [
        [results_df.where("request_id = 1").count()],
        [3],
        [3],
        [7],
        [0],
        [0],
    ]
    assert not files


def test_incremental_selection_resumes_from_last_commit(spark, awkward_dir, tmp_path):
    with stopping_at(VersionedTables, "commit", call=3), pytest.raises(Stop):
        select_incrementally(
            seed_candidates(spark, awkward_dir), Setting(2), 5, str(tmp_path)
        )
    mtimes_before = list_file_mtimes(tmp_path / "selection" / "1")
    assert mtimes_before

    candidates = seed_candidates(spark, awkward_dir)
    with pytest.raises(ValueError, match="was started with"):
        select_incrementally(candidates, Setting(3), 5, str(tmp_path))
    selection_df = select_incrementally(candidates, Setting(2), 5, str(tmp_path))
    assert_matches_sql(selection_df, selections_sql.SELECT_IN_ROUNDS, awkward_dir)
    assert list_file_mtimes(tmp_path / "selection" / "1") == mtimes_before


def test_incremental_selection_rejects_different_seed_or_corpus_of_same_size(
    spark, tmp_path
):
    def run_selection(corpus, seed):
        features = FeatureSet.of(seed_features(make_lines_df(spark, [seed])))
        candidates = find_candidates(make_corpus_df(spark, corpus), features)
        return (
            select_incrementally(candidates, Setting(1), 1, str(tmp_path))
            .first()
            .pair_id
        )

    corpus = {1: ("a", "x"), 2: ("b", "x")}
    assert run_selection(corpus, "a") == run_selection(corpus, "a") == 1
    for changed_inputs in ((corpus, "b"), ({1: ("b", "x"), 2: ("a", "x")}, "a")):
        with pytest.raises(ValueError, match="was started with"):
            run_selection(*changed_inputs)


def test_request_is_reprocessed_when_it_or_its_inputs_change(spark, tmp_path):
    def run_request(n_pairs, seed="a", first_src="a"):
        corpus = make_corpus_df(spark, {1: (first_src, "x"), 2: ("b", "y y")})
        lines_df = make_df(spark, [(0, "set", seed, None)], SCHEMAS["testset_lines"])
        requests_df = make_df(
            spark, [(7, "set", *LANGUAGES, n_pairs)], SCHEMAS["selection_requests"]
        )
        (row,) = (
            RequestRunner(corpus, lines_df, LANGUAGES)
            .run(requests_df, str(tmp_path))
            .collect()
        )
        output_lines = sum(read_part_lines(tmp_path / "training" / "request_id=7"), [])
        return row.status, row.pair_id, [line.split("\t")[1] for line in output_lines]

    assert run_request(-1) == ("bad_size", None, [])
    assert run_request(1) == ("ok", 1, ["x"])
    assert run_request(1, seed="b") == ("ok", 2, ["y y"])
    assert run_request(1, seed="b", first_src="b") == ("ok", 1, ["x"])
    assert run_request(0) == ("ok", None, [])


@pytest.mark.usefixtures("either_plan")
def test_lines_with_duplicate_text_are_traced_to_distinct_pairs(spark, tmp_path):
    lines = [
        "a\tx\t-1.5",
        "a\tx\t2",
        "a\tx\t1E-3",
        "b\tc \t\t0.5",
        "gone\ty\tbad",
        "no tab",
    ]
    (tmp_path / "training").write_text("\n".join(lines))
    corpus = {9: ("a", "x"), 4: ("a", "x"), 5: ("b\tc\n", None), 6: ("A", "x")}
    assert_same_rows(
        trace_training_file(
            str(tmp_path / "training"), make_corpus_df(spark, corpus)
        ).collect(),
        [
            ("a\tx", 1, 2.0, 4),
            ("a\tx", 2, 0.001, 9),
            ("a\tx", 3, -1.5, None),
            ("b\tc \t", 1, 0.5, 5),
            ("gone\ty", 1, None, None),
            ("no tab", 1, None, None),
        ],
    )


def test_tuning_saves_best_parameters_on_training_split(spark, tmp_path):
    corpus = make_corpus_df(
        spark, {1: ("b a", "wrong order"), 2: ("a b", "right order")}
    )
    lines = [(0, "set", "a b", "right order"), (1, "set", "a b", "wrong order")]
    grid = [Tuning(1, 0.5), Tuning(2, 0.5), Tuning(2, 0.25)]
    report_df = tune(
        corpus, make_df(spark, lines, SCHEMAS["testset_lines"]), 1, grid, str(tmp_path)
    )
    assert report_df.collect() == [
        (1, 0.5, 0.0, False, None),
        (2, 0.25, 1.0, True, 0.0),
        (2, 0.5, 1.0, False, None),
    ]
    assert Tuning.load(spark, str(tmp_path)) == Tuning(2, 0.25)
