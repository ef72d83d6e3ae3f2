"""Settings and input readers shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairsift.operators.alignment import both_sides
from pairsift.operators.candidates import Candidates, find_candidates
from pairsift.operators.features import line_features, seed_features
from pairsift.operators.matching import FeatureSet
from pairsift.operators.selection import Setting
from pairsift.plans.joins import union_all
from pairsift.plans.scratch import scratch_path
from pairsift.sources.tables import read_table

# Language codes of src and trg in sentence_pairs, and of text and ref_text in testset_lines.
LANGUAGES = ("qaa", "qab")

# Default training set size, in sentence pairs.
TRAINING_PAIRS = 100_000

# Selections sized relative to the corpus take 1 / ONE_IN of its pairs.
ONE_IN = 20


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_path(spark, "output")


def sentence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentence_pairs")


def seed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "testset_lines")


def raw_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all corpus files, tagged with their ``side``."""
    return both_sides(
        *(
            read_table(spark, data_dir, name)
            for name in ("source_lines", "target_lines")
        )
    )


def file_features(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    """Parse features from the union of the given feature line tables."""
    return line_features(
        union_all([read_table(spark, data_dir, name) for name in table_names])
    )


def seed_candidates(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> Candidates:
    """Find sentence pairs that match a test set n-gram, across all sets or per `by` group."""
    features = FeatureSet.of(seed_features(seed_lines(spark, data_dir)), by)
    return find_candidates(sentence_pairs(spark, data_dir), features)


def setting_for_fraction(corpus_df: DataFrame, one_in: int = ONE_IN) -> Setting:
    """Return a setting that selects 1 / `one_in` of the corpus, rounded up."""
    return Setting((corpus_df.count() + one_in - 1) // one_in)
