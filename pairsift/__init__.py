"""Feature-decay selection of translation training data on Apache Spark."""

from pairsift.jobs.tracing import trace_training_file
from pairsift.jobs.updates import update_corpus
from pairsift.operators.features import line_features, seed_features
from pairsift.operators.selection import select

__all__ = [
    "line_features",
    "select",
    "update_corpus",
]
