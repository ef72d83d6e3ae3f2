import random

import corpus_pipeline
from tests.comparing import data_folder
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    random_text,
    load_rows,
)
from tests.llm.test_packing import count_sequences


def run_stages(spark, docs, output_dir, data_dir) -> dict[str, list]:
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        result = spark.read.parquet(str(output_dir / name))
        assert result.dtypes == docs.dtypes or stage is corpus_pipeline.pack
        docs, outputs[name] = result, result.collect()
    return outputs


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    high_quality, non_toxic, deduped, trimmed, pieces = run_stages(
        spark, docs, tmp_path, data_dir
    ).values()
    assert (
        docs.count() > len(high_quality) > len(non_toxic) > len(deduped) >= len(trimmed)
    )

    labels = {row["doc_id"]: row for row in load_rows("labels", "sf0.01")}
    assert all(
        labels[row.doc_id]["quality"] for row in high_quality if row.doc_id in labels
    )
    dropped = [
        labels[r.doc_id]["toxic"]
        for r in set(high_quality) - set(non_toxic)
        if r.doc_id in labels
    ]
    assert sum(dropped) > 0.8 * len(dropped)
    assert len({row.text for row in deduped}) == len(deduped)

    retained_words = brute_force.kept_words(
        [(row.doc_id, row.text) for row in deduped], 13
    )
    expected = {doc_id: words for (doc_id, _), words in retained_words.items() if words}
    assert {
        row.doc_id: brute_force.split_words(row.text) for row in trimmed
    } == expected
    assert all(row.n_chars == len(row.text) for row in trimmed)

    assert {row.doc_id for row in pieces} == set(expected)
    count_sequences([(row.sequence_id, row.offset, row.length) for row in pieces], 4096)
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(pieces)


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = make_documents_df(
        spark,
        [*edge_case_documents(), (30, random_text(random.Random(9), 80))],
        clashing=True,
    )
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, data_folder("sf0.001")).where("doc_id = 30").collect()
        assert len(rows) == 1
        assert (
            stage is corpus_pipeline.pack or rows == docs.where("doc_id = 30").collect()
        )


def test_empty_table(spark, tmp_path):
    outputs = run_stages(
        spark, make_documents_df(spark, []), tmp_path, data_folder("sf0.001")
    )
    assert not any(outputs.values())
