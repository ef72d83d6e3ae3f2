"""Run the training-data operators with production settings on a directory of Parquet tables.

Each query returns digests instead of its operator's large outputs, so that runs are easy to
compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from pairsift.llm import bpe
from pairsift.llm.packing import pack_pieces
from pairsift.llm.pieces import tokenize_into_pieces
from pairsift.llm.quality import evaluate_quality
from pairsift.llm.simhash import group_near_duplicates
from pairsift.llm.substring_dedup import remove_repeated_passages
from pairsift.llm.suffix_dedup import remove_repeated_strings
from pairsift.llm.token_counts import count_section_tokens, add_prose_sections
from pairsift.llm.top_k import quantize, top_k_search
from pairsift.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pairsift.llm.vocabularies import read_ranks, resolve_tokenizer_path
from pairsift.llm.workers import limit_arrow_batch_bytes
from pairsift.plans.staging import repartition_small_input, stage
from pairsift.sources.text import literal_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PASSAGE_WORDS = 13
REPEAT_BYTES = 100
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TOXIC_FROM = 0.3


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it has too few files to use all cores."""
    df = spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))
    return (
        repartition_small_input(df)
        if len(df.inputFiles()) < spark.sparkContext.defaultParallelism
        else df
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, each with a token ID checksum."""
    path = resolve_tokenizer_path("word_bpe_49k.json")
    pieces = tokenize_into_pieces(
        docs, path, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, excluding the holdout set."""
    labels = read(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(_read_documents(spark, data_dir), labels)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's placement."""
    return pack_pieces(
        build_training_pieces(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and summarize each document's result."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(
        _read_documents(spark, data_dir), PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbors of every 20th vector, quantized in steps of 1/64."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's first sentence, body and last line."""
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    counts = count_section_tokens(
        add_prose_sections(_read_documents(spark, data_dir)), ranks
    )
    sections = counts.selectExpr(
        "doc_id", "inline(section_tokens)", "n_tokens AS document_tokens"
    )
    return sections.withColumnRenamed("name", "section")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    return score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes all quality rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed"
    results = evaluate_quality(_read_documents(spark, data_dir), report=metric_cols)
    return results.selectExpr("doc_id", *metric_cols, base_failed, "kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = group_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def dedup_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier and summarize each document's result."""
    return remove_repeated_strings(
        _read_documents(spark, data_dir), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with a multilingual byte-level BPE vocabulary."""
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    with limit_arrow_batch_bytes(spark):
        digests = bpe.encode(_read_documents(spark, data_dir), ranks).select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            sha2("packed_ids", 256).alias("ids_sha256"),
            sha2(bpe.decode(col("ids"), ranks), 256).alias("decoded_sha256"),
        )
        return stage(digests).rows


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return expr("crc32(binary(string(doc_id))) % 4 <=> 2")
