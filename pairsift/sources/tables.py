"""Schemas, readers and writers for the Parquet tables used by the built-in queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairsift.sources.text import literal_path, overwrite_writer

_CORPUS_LINES_SCHEMA = "corpus_id long, line_no long, text string, sent_at timestamp"
_FEATURE_LINES_SCHEMA = "line_no long, text string"

SCHEMAS = {
    "sentence_pairs": "pair_id long, origin string, src string, trg string, added_at timestamp",
    "pair_updates": (
        "update_id long, pair_id long, deleted boolean, origin string, src string, trg string, "
        "changed_at timestamp"
    ),
    "corpus_files": "corpus_id long, src_path string, trg_path string",
    "source_lines": _CORPUS_LINES_SCHEMA,
    "target_lines": _CORPUS_LINES_SCHEMA,
    "testset_lines": "line_no long, test_set string, text string, ref_text string",
    "ngram_lines": _FEATURE_LINES_SCHEMA,
    "phrase_lines": _FEATURE_LINES_SCHEMA,
    "selection_requests": (
        "request_id long, test_set string, lang_from string, lang_to string, num_selected int"
    ),
    "documents": "doc_id long, text string",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that also picks up new files added to its directory."""
    # Streaming sources treat a plain path as a directory. A glob can also match a single file.
    pattern = literal_path(f"{data_dir}/{name}") + "[.]parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``<output_dir>/<name>.parquet``, overwriting any previous output, and read it back."""
    path = f"{output_dir}/{name}.parquet"
    overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
    return stored_df.select(*df.columns)
