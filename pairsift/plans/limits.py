"""Session configuration for task and broadcast size limits.

These settings determine which query plan is used and never affect results.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.pairsift.broadcastBytes"
ROWS_PER_TASK = "spark.pairsift.rowsPerTask"
TASK_BYTES = "spark.pairsift.taskBytes"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table's measured, uncompressed size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(256 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key's rows are split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def task_bytes(spark: SparkSession) -> int:
    """Return the target number of bytes per task for sorts and aggregations."""
    return int(spark.conf.get(TASK_BYTES, str(256 * 1024 * 1024)))


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its original value on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
