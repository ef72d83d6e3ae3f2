"""Materialize intermediate tables for reuse and collect their size statistics."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct, to_json, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from pairsift.filesystem import Location, ManagedDirectory
from pairsift.functions.columns import nested_literal, quote_identifier
from pairsift.plans.limits import broadcast_bytes, changed_setting, task_bytes
from pairsift.plans.scratch import scratch_path, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Inputs below this size per core are repartitioned before expensive transformations.
_SPREAD_BYTES_PER_CORE = 32 * 1024 * 1024
_MIN_BYTES_PER_TASK = 32 * 1024

# Approximate upper bound on the bytes of tokens and matches produced per byte of compressed text.
_TEXT_EXPANSION_FACTOR = 128
_MAX_SAMPLED_FILES = 16
_SORTED_ROW_BYTES = 80
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Staged:
    """A DataFrame that is cheap to re-read, with measured upper bounds on its size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    widest_row: int
    facts: dict[str, Any]
    folder: ManagedDirectory | None = None

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.n_bytes <= broadcast_bytes(self.rows.sparkSession)

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if small, or a sort-merge hint otherwise."""
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def derived(self, rows: DataFrame, at_most: int | None = None) -> "Staged":
        """Propagate size bounds to a DataFrame that cannot be larger, e.g. a subset or aggregate."""
        n_rows = self.n_rows if at_most is None else min(self.n_rows, at_most)
        n_bytes = min(self.n_bytes, n_rows * self.widest_row)
        return replace(self, rows=rows, n_rows=n_rows, n_bytes=n_bytes)

    def select(self, *columns: Column | str) -> "Staged":
        return self.derived(self.rows.select(*columns))

    def where(self, condition: Column | str) -> "Staged":
        return self.derived(self.rows.where(condition))

    def free(self) -> None:
        """Delete the files written by :func:`stage`. The DataFrame must not be read afterwards."""
        if self.folder:
            self.folder.remove()


def stage(rows: DataFrame, **facts: Column) -> Staged:
    """Write a DataFrame to the shared scratch directory, collecting statistics in the same pass.

    Staging survives executor loss, truncates the lineage and keeps generated ids stable.
    `facts` are additional aggregate metrics to observe during the write.
    """
    return _write_staged(rows, _create_stage_folder(rows.sparkSession), facts)


def stage_and_clean_shuffle(rows: DataFrame, **facts: Column) -> Staged:
    """Stage a DataFrame and have Spark delete its shuffle files, which are no longer needed."""
    with changed_setting(rows.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return stage(rows, **facts)


def stage_result(
    spark: SparkSession, build: Callable[[], DataFrame], **facts: Column
) -> Staged:
    """Stage the DataFrame returned by `build`, then delete any intermediate tables it staged."""
    stage_dir = _create_stage_folder(spark)
    with scratch_scope(spark):
        return _write_staged(build(), stage_dir, facts)


def _create_stage_folder(spark: SparkSession) -> ManagedDirectory:
    return ManagedDirectory(spark, scratch_path(spark, "stage"))


def _write_staged(
    rows: DataFrame, stage_dir: ManagedDirectory, facts: dict[str, Column]
) -> Staged:
    spark = rows.sparkSession
    path = f"{stage_dir.path}/rows"
    observation = Observation()
    rows.observe(observation, *_stats_columns(rows.schema, facts)).write.parquet(path)
    table = _staged_from_stats(
        spark.read.schema(rows.schema).parquet(path), **observation.get
    )
    return replace(table, folder=stage_dir)


def measure(rows: DataFrame, **facts: Column) -> Staged:
    """Collect the same statistics as :func:`stage` for data that is already materialized."""
    return _staged_from_stats(
        rows, **rows.agg(*_stats_columns(rows.schema, facts)).first().asDict()
    )


def weight_threshold(table: Staged, weight_col: str, n_bytes: int) -> int:
    """Return a threshold such that the rows with `weight_col` at or above it fit in `n_bytes`."""
    threshold, subset = 0, table
    while subset.n_bytes > max(n_bytes, 0):
        threshold = max(threshold, 1) * max(2, subset.n_bytes // max(n_bytes, 1))
        subset = measure(table.rows.where(col(weight_col) >= threshold))
    return threshold


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent checksum of all rows, to identify a previously seen input."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    n_rows, hash_sum = rows.agg(count("*"), F.sum(row_hash)).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


def literal_table(spark: SparkSession, records: list[dict], schema_ddl: str) -> Staged:
    """Build a table from in-memory records, such as settings or a list of files.

    `schema_ddl` lists the column names and types, e.g. ``"path: string, n: int"``.
    """
    rows = spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, f"array<struct<{schema_ddl}>>"))
    )
    row_sizes = [
        32 + 16 * len(record) + len(str(record).encode()) for record in records
    ]
    return Staged(
        rows, len(records), sum(row_sizes), max(row_sizes, default=0), facts={}
    )


def _stats_columns(schema: StructType, facts: dict[str, Column]) -> list[Column]:
    row_size = _row_bytes(schema)
    return [
        F.expr("count(1) AS n_rows"),
        F.expr(f"coalesce(sum({row_size}), 0) AS n_bytes"),
        F.expr(f"coalesce(max({row_size}), 0) AS widest_row"),
        *(metric.alias(name) for name, metric in facts.items()),
    ]


def _staged_from_stats(
    rows: DataFrame, n_rows: int, n_bytes: int, widest_row: int, **facts: Any
) -> Staged:
    return Staged(rows, n_rows, n_bytes, widest_row, facts)


def _row_bytes(schema: StructType) -> str:
    """Build a SQL expression for a row's size in bytes in a join hash table."""
    field_sizes = (
        _content_bytes(quote_identifier(field.name), field.dataType) for field in schema
    )
    return " + ".join([f"{32 + 16 * len(schema)}L", *filter(None, field_sizes)])


def _content_bytes(expr: str, dtype: DataType, depth: int = 0) -> str | None:
    """Build SQL for the byte size of a value's variable-length data; None for fixed-width types."""
    if isinstance(dtype, StringType | BinaryType):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        field_sizes = (
            _content_bytes(f"{expr}.{quote_identifier(f.name)}", f.dataType, depth)
            for f in dtype
        )
        return " + ".join([f"{8 + 16 * len(dtype)}L", *filter(None, field_sizes)])
    if isinstance(dtype, MapType):
        keys_size = _content_bytes(f"map_keys({expr})", ArrayType(dtype.keyType), depth)
        values_size = _content_bytes(
            f"map_values({expr})", ArrayType(dtype.valueType), depth
        )
        return f"{keys_size} + {values_size}"
    if not isinstance(dtype, ArrayType):
        return None
    acc, item = f"_total{depth}", f"_item{depth}"
    item_size = _content_bytes(item, dtype.elementType, depth + 1)
    if item_size is None:
        return f"9L * coalesce(array_size({expr}), 0)"
    return f"coalesce(aggregate({expr}, 0L, ({acc}, {item}) -> {acc} + 16 + {item_size}), 0)"


def repartition_small_input(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across the available cores before a row-expanding transformation.

    Spark sizes scan partitions by bytes, so a few small files would be tokenized by only a few
    tasks. A large input already has enough splits and is not shuffled.
    """
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = rows.inputFiles()
    if not 0 < len(files) <= 2 * n_cores:
        return rows
    n_bytes = sum(Location.of_uri(spark, file).n_bytes() for file in files)
    n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    should_repartition = n_tasks > 1 and n_bytes < n_cores * _SPREAD_BYTES_PER_CORE
    return rows.repartition(n_tasks, *partition_cols) if should_repartition else rows


def repartition_texts(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Like :func:`repartition_small_input`, but also split large inputs so matches fit in memory.

    Shuffling the texts once lets their far more numerous matches be grouped within each partition.
    """
    n_tasks = estimate_text_tasks(rows)
    is_large = n_tasks > rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_tasks, *partition_cols)
        if is_large
        else repartition_small_input(rows, *partition_cols)
    )


def estimate_text_tasks(rows: DataFrame) -> int:
    """Estimate the task count for token-level processing from the size of the input files."""
    spark = rows.sparkSession
    files = [] if rows.isStreaming else sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    n_bytes = sum(Location.of_uri(spark, file).n_bytes() for file in sampled_files)
    return _tasks_for_bytes(
        spark,
        _TEXT_EXPANSION_FACTOR * n_bytes * len(files) // max(len(sampled_files), 1),
    )


def repartition_for_sort(
    rows: DataFrame, n_rows: int, *partition_cols: str
) -> DataFrame:
    """Hash-partition up to `n_rows` narrow rows into enough partitions to sort in memory."""
    n_tasks = _tasks_for_bytes(rows.sparkSession, n_rows * _SORTED_ROW_BYTES)
    if n_tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(n_tasks, *partition_cols)
    return rows.repartition(*partition_cols)


def _tasks_for_bytes(spark: SparkSession, n_bytes: int) -> int:
    return min(n_bytes // task_bytes(spark) + 1, _MAX_TASKS)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so they are evaluated once per input row, before any ``explode``.

    Spark defers a plain projection until the column is first read and inlines it into filters.
    After an ``explode``, that would evaluate it once per generated row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))
