import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from pairsift.plans.joins import lookup, pick_rows
from pairsift.plans.limits import BROADCAST_BYTES, ROWS_PER_TASK, TASK_BYTES
from pairsift.plans.ranking import rank_rows, running_total
from pairsift.plans.scratch import scratch_path, scratch_scope, get_scratch_root
from pairsift.plans.staging import stage, stage_result
from tests.comparing import assert_same_rows
from tests.samples import make_df

_random = random.Random(1)

# Skewed data: about half of the rows are in one group, and about half tie on the first sort key.
QUOTAS = {"hot": 27, None: 18, "b": 9, "rare": 36}
ROWS = [
    (
        i,
        team,
        QUOTAS[team],
        _random.choice([1.5, _random.random()]),
        _random.randint(1, 9),
    )
    for i, team in enumerate(_random.choices(list(QUOTAS), [20, 10, 9, 1], k=600))
]
SCHEMA = "id long, team string, quota long, value double, weight int"
SORTED_ROWS = sorted(ROWS, key=lambda row: (-row[3], row[0]))


def order():
    return [-col("value"), "id"]


def get_max_partition_size(df):
    """Return the row count of the largest partition in the final stage."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values())


@pytest.fixture
def many_tasks(configure):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.enabled", False)
    configure(ROWS_PER_TASK, 1000)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    ("by", "limit"),
    [
        ([], None),
        ([], 70),
        (["team"], None),
        (["team"], 0),
        (["team", "quota"], "quota"),
    ],
)
def test_ranks_match_sort_order(spark, by, limit):
    group_counts, expected = Counter(), []
    for row in SORTED_ROWS:
        group = row[1] if by else ""
        if limit is None or group_counts[group] < (
            row[2] if limit == "quota" else limit
        ):
            expected.append((*row, group_counts[group]))
        group_counts[group] += 1
    ranked_df = rank_rows(
        stage(make_df(spark, ROWS, SCHEMA)), order(), by=by, limit=limit
    )
    assert_same_rows(ranked_df.collect(), expected)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_stop_at_limit(spark, by):
    totals, expected = Counter(), []
    for row in SORTED_ROWS:
        group = row[1] if by else ""
        totals[group] += row[4]
        if totals[group] <= 700:
            expected.append((*row, totals[group]))
    totals_df = running_total(
        stage(make_df(spark, ROWS, SCHEMA)), "weight", order(), by=by, limit=700
    )
    assert_same_rows(totals_df.collect(), expected)


def test_ranking_handles_max_slice_count_and_empty_sample(spark, configure):
    configure(ROWS_PER_TASK, 100)
    table = stage(spark.range(300_000).selectExpr("id", "id % 3 AS team"))
    assert (
        rank_rows(table, ["id"], by=["team"]).where("rank = id DIV 3").count()
        == 300_000
    )
    configure(ROWS_PER_TASK, 100_000)
    filtered_table = table.where("id IN (5, 9)").select("id")
    assert sorted(rank_rows(filtered_table, ["id"]).collect()) == [(5, 0), (9, 1)]


@pytest.mark.usefixtures("many_tasks")
def test_ranking_spreads_tied_group_across_partitions(spark):
    table = stage(
        spark.range(30_000).selectExpr("id", "'hot' AS team", "1.5D AS value")
    )
    assert get_max_partition_size(rank_rows(table, order(), by=["team"])) < 30_000 / 5


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(("how", "null_safe"), [("inner", False), ("left", True)])
def test_lookup_matches_join_semantics(spark, how, null_safe):
    labels = [("hot", 1), ("hot", 2), (None, 3), ("absent", 4)]
    expected = []
    for row in ROWS:
        matches = [
            label
            for team, label in labels
            if team == row[1] and (null_safe or team is not None)
        ]
        expected += [
            (row[0], label) for label in matches or ([None] if how == "left" else [])
        ]
    table = stage(make_df(spark, labels, "team string, label int"))
    joined_df = lookup(make_df(spark, ROWS, SCHEMA), table, ["team"], how, null_safe)
    assert_same_rows(joined_df.select("id", "label").collect(), expected)


@pytest.mark.usefixtures("many_tasks")
def test_non_broadcast_join_spreads_hot_key_across_partitions(spark, configure):
    configure(BROADCAST_BYTES, 0)
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 10 = 0, id, 1) AS key")
    joined_df = lookup(skewed_df, stage(spark.range(30_000).toDF("key")), ["key"])
    assert get_max_partition_size(joined_df) < 30_000 / 5


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("join", [lookup, pick_rows])
def test_int_and_long_join_keys_match(spark, join):
    df = spark.range(300).selectExpr("if(id < 100, 7, id) AS key")
    table = stage(spark.range(0, 300, 7).selectExpr("int(id) AS key"))
    assert join(df, table, ["key"]).count() == 100 + len(range(105, 300, 7))


def test_staged_size_includes_text_length(spark, configure):
    configure(BROADCAST_BYTES, 50_000)
    assert stage(spark.range(10).withColumn("text", lit("a"))).is_small
    assert not stage(
        spark.range(10).withColumn("text", repeat(lit("a"), 10_000))
    ).is_small


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_table = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            stage(spark.range(3)).rows.inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_table.rows.count() == 3


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_uses_configured_checkpoint_dir(spark):
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_root(cluster_session) == "hdfs:///shared"
    assert scratch_path(spark, "anything").startswith(get_scratch_root(spark))


def test_scratch_root_falls_back_to_local_dir_only_in_local_mode():
    assert Path(get_scratch_root(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn", {}))


@pytest.mark.parametrize(
    "value",
    [
        "map_from_arrays(words, words)",
        "struct(array(words))",
        "array(struct(1, words))",
    ],
)
def test_broadcast_size_includes_nested_values(spark, configure, value):
    configure(BROADCAST_BYTES, 500_000)
    words_expr = "transform(sequence(1, 10000), i -> repeat(string(i), 20)) AS words"
    assert not stage(
        spark.range(1).selectExpr(words_expr).selectExpr(f"{value} AS `a.b`")
    ).is_small


def test_stage_result_deletes_intermediates_and_keeps_result_until_freed(spark):
    intermediates = []

    def build():
        intermediates.append(stage(spark.range(5)))
        return intermediates[0].rows.where("id > 1")

    result = stage_result(spark, build)
    assert result.rows.count() == 3 and not intermediates[0].folder.exists()
    result.free()
    assert not result.folder.exists()


def test_ranking_many_groups_with_limit_avoids_sort_merge_join(
    spark, configure, capsys
):
    configure(ROWS_PER_TASK, 1000)
    configure(BROADCAST_BYTES, 5000)
    table = stage(spark.range(10_000).selectExpr("id", "int(sqrt(id)) AS team"))
    ranked_df = rank_rows(table, [col("id") % 7, "id"], by=["team"], limit=1)
    ranked_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    expected_ids = [
        min(range(n * n, (n + 1) ** 2), key=lambda i: i % 7) for n in range(100)
    ]
    assert sorted(row.id for row in ranked_df.collect()) == expected_ids


def test_ranking_parallelism_scales_with_input_size(spark, configure):
    configure(TASK_BYTES, 200_000)
    table = stage(spark.range(30_000).selectExpr("id", "id % 1000 AS team"))
    assert get_max_partition_size(rank_rows(table, ["id"], by=["team"])) < 30_000 / 5
