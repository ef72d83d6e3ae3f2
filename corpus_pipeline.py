"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
`sf_dir` is the directory containing the ``documents`` and ``labels`` tables. Every stage except the
last preserves its input columns. See each stage's operator for how it handles edge cases.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUT`` to write ``OUT/sequences.parquet``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from pairsift.llm import queries
from pairsift.llm.packing import assemble_sequences, pack_pieces
from pairsift.llm.quality import evaluate_quality
from pairsift.llm.simhash import drop_near_duplicates
from pairsift.llm.substring_dedup import remove_repeated_passages
from pairsift.llm.toxicity import score_toxicity
from pairsift.plans.staging import stage_and_clean_shuffle
from pairsift.session import get_session
from pairsift.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return evaluate_quality(_wrap_in_struct(docs)).where("kept").select("row.*")


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labelled documents in `sf_dir`."""
    scored = score_toxicity(
        _wrap_in_struct(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored.where(col("score") < queries.TOXIC_FROM).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents, dropping documents this leaves empty."""
    # Null out the struct's copy of the text to avoid shuffling it twice.
    null_text = lit(None).cast(docs.schema["text"].dataType)
    wrapped = _wrap_in_struct(docs).withColumn(
        "row", col("row").withField("text", null_text)
    )
    deduped = remove_repeated_passages(wrapped, queries.PASSAGE_WORDS)
    original_row = col("row").withField("text", col("text"))
    deduped_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        deduped_row = deduped_row.withField("n_chars", n_chars)
    row = when(col("n_removed") > 0, deduped_row).otherwise(original_row)
    return (
        deduped.where("n_removed = 0 OR n_removed < n_words")
        .withColumn("row", row)
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence."""
    return pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    previous = None
    for _, stage_fn in STAGES:
        staged = stage_and_clean_shuffle(stage_fn(spark, docs, sf_dir))
        if previous:
            previous.free()
        docs, previous = staged.rows, staged
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so an operator's output cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean documents and pack them into sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out")
    args = parser.parse_args()
    write_table(
        assemble_sequences(run(get_session(), args.data_dir)), args.out, "sequences"
    )


if __name__ == "__main__":
    main()
