"""Grid search over n-gram order and decay, using test sets with reference translations."""

import json
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairsift.filesystem import Location
from pairsift.functions.decay import DEFAULT_DECAY
from pairsift.operators.candidates import find_candidates
from pairsift.operators.coverage import translation_coverage
from pairsift.operators.features import seed_features_by_order
from pairsift.operators.matching import FeatureSet
from pairsift.operators.ngrams import DEFAULT_MAX_ORDER
from pairsift.operators.selection import Setting, sweep
from pairsift.plans.staging import literal_table, stage

_FILE = "tuned_settings.json"


@dataclass(frozen=True, order=True)
class Tuning:
    """Selection hyperparameters: the maximum seed n-gram order and the decay factor."""

    max_order: int = DEFAULT_MAX_ORDER
    decay: float = DEFAULT_DECAY

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tuning":
        """Load the hyperparameters that :func:`tune` saved in `folder`."""
        return cls(**json.loads((Location(spark, folder) / _FILE).read_text()))

    def save(self, spark: SparkSession, folder: str) -> None:
        (Location(spark, folder) / _FILE).write_text(json.dumps(asdict(self)))


def tune(
    corpus: DataFrame, test_lines: DataFrame, n: int, grid: Collection[Tuning], out: str
) -> DataFrame:
    """Evaluate each `grid` entry on the even-numbered test lines and save the best under `out`.

    Odd-numbered lines are held out and used only afterwards, to compare the best entry with the
    default. Ties are broken by lower order, then lower decay.
    """
    spark = corpus.sparkSession
    is_training = col("line_no") % 2 == 0
    train_coverage = evaluate_grid(corpus, test_lines.where(is_training), n, grid)
    best = min(grid, key=lambda tuning: (-train_coverage[tuning], tuning))
    best.save(spark, out)
    heldout_coverage = evaluate_grid(
        corpus, test_lines.where(~is_training), n, {best, Tuning()}
    )
    records = [
        {
            **asdict(tuning),
            "train_coverage": train_coverage[tuning],
            "chosen": tuning == best,
            "heldout_coverage": heldout_coverage.get(tuning),
        }
        for tuning in sorted(grid)
    ]
    schema = (
        "max_order: int, decay: double, train_coverage: double, chosen: boolean, "
        "heldout_coverage: double"
    )
    return literal_table(spark, records, schema).rows


def evaluate_grid(
    corpus: DataFrame, test_lines: DataFrame, n: int, grid: Collection[Tuning]
) -> dict[Tuning, float]:
    """Return, per grid entry, the ``ref_text`` bigram coverage of `n` pairs selected for ``text``.

    Selection does not use ``ref_text``, so coverage measures its usefulness for translation.
    """
    features = seed_features_by_order(test_lines, [tuning.max_order for tuning in grid])
    candidates = find_candidates(corpus, FeatureSet.of(features, by=["max_order"]))
    settings = defaultdict(list)
    for tuning in sorted(set(grid)):
        settings[tuning.max_order].append(Setting(n, tuning.decay))
    selected = stage(sweep(candidates, settings).rows)
    rows = translation_coverage(
        selected, corpus, test_lines, by=["max_order", "decay"]
    ).collect()
    coverage = {Tuning(row.max_order, row.decay): row.coverage for row in rows}
    return {tuning: coverage.get(tuning, 0.0) for tuning in grid}
