"""Readers and writers for UTF-8 text files that preserve line order.

A *file* may also be a directory of part files, which are concatenated in filename order.
U+FEFF (BOM) is preserved like any other character, even at the start of a file.
"""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain, compress

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from pairsift.filesystem import Location
from pairsift.functions.columns import nested_literal
from pairsift.plans.joins import lookup
from pairsift.plans.staging import Staged, literal_table, stage

_BOM = "\N{BYTE ORDER MARK}"

# Number of files to inspect concurrently, since remote storage has high latency.
_INSPECTION_THREADS = 16

# Above this many tasks, part file names no longer sort in numeric order.
_MAX_WRITE_TASKS = 100_000

_HIDDEN_PREFIXES = ("_", ".")

# Expected output entries: part files, markers, receipts, checksums and partition directories.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"part-|_SUCCESS$|_temporary$|_for-|\..*\.crc$|\.spark-staging-|\w+="
)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(path))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read each line into a ``text`` column, with no ordering guarantee."""
    qualified_paths, bom_files = _inspect_paths(spark, [path])
    if bom_files:
        return read_lines(spark, path).select("text")
    return spark.read.text(literal_path(qualified_paths[0])).toDF("text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's zero-based ``line_index`` and ``text``. Lines end with LF, CRLF or CR."""
    return read_line_files(spark, [{"path": path}], "path: string")


def read_line_files(
    spark: SparkSession, files: Sequence[dict], schema: str
) -> DataFrame:
    """Read multiple files at once, indexing the lines of each as in :func:`read_lines`.

    :param files: one dict per file, with its ``path`` and any label columns to add to its lines.
    :param schema: the schema of those dicts, e.g. ``"path: string, side: string"``.
    """
    return scan_line_files(spark, files, schema)[0]


def scan_line_files(
    spark: SparkSession, files: Sequence[dict], schema: str
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of :func:`read_line_files` plus each file block's labels and ``n_lines``.

    Lines are numbered within each block, then adjusted by a per-block offset based on the line
    counts of the preceding blocks. This avoids shuffling the lines.
    """
    paths, bom_files = _inspect_paths(spark, [file["path"] for file in files])
    files = [{**file, "path": path} for file, path in zip(files, paths, strict=True)]
    manifest = literal_table(spark, files, schema)
    scan = spark.read.text(sorted(set(map(literal_path, paths))))
    # Materialize the scan, since Spark might choose different block boundaries on a rescan.
    lines = stage(
        scan.selectExpr(
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _block",
            "monotonically_increasing_id() AS _place",
            "value AS text",
        )
    ).rows
    blocks = (
        lines.groupBy("_file", "_block")
        .agg(count("*").alias("n_lines"), F.min("_place").alias("_first"))
        .withColumn("path", explode(_file_and_folder("_file")))
        .join(manifest.join_side(), "path")
    )
    block_window = Window.partitionBy(*manifest.rows.columns).orderBy("_file", "_block")
    offset = F.sum("n_lines").over(block_window) - col("n_lines") - col("_first")
    has_bom = array_contains(
        nested_literal(bom_files, "array<string>"), _file_and_folder("_file")[0]
    )
    bom_row_id = when(has_bom & (col("_block") == 0), col("_first"))
    label_cols = [column for column in manifest.rows.columns if column != "path"]
    block_offsets = stage(
        blocks.withColumns({"_shift": offset, "_marked": bom_row_id}).drop("path")
    )
    text = expr(f"if(_place = _marked, concat('{_BOM}', text), text) AS text")
    lines_with_offsets = lookup(lines, block_offsets, ["_file", "_block"])
    return (
        lines_with_offsets.select(
            *label_cols, expr("_place + _shift AS line_index"), text
        ),
        block_offsets.rows.select(*label_cols, "n_lines"),
    )


def _inspect_paths(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the qualified paths and the part files that start with a BOM, which Spark strips."""

    def list_part_files(path: str) -> list[str]:
        location = Location(spark, path)
        if not location.is_folder():
            return [path]
        return [
            f"{path}/{name}"
            for name in location.names()
            if not name.startswith(_HIDDEN_PREFIXES)
        ]

    def has_bom(part_file: str) -> bool:
        return Location(spark, part_file).opening(len(_BOM.encode())) == _BOM.encode()

    with ThreadPoolExecutor(_INSPECTION_THREADS) as pool:
        qualified_paths = list(pool.map(partial(_resolve_input_path, spark), paths))
        part_files = list(
            chain.from_iterable(pool.map(list_part_files, set(qualified_paths)))
        )
        return qualified_paths, list(
            compress(part_files, pool.map(has_bom, part_files))
        )


def _resolve_input_path(spark: SparkSession, path: str) -> str:
    """Qualify a file or flat directory path, rejecting input that Spark would silently skip."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"{path} does not exist")
    qualified_path = location.qualified()
    if qualified_path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES):
        raise ValueError(f"Spark takes {path} for a hidden file")
    if any(not name.startswith(_HIDDEN_PREFIXES) for name in location.subfolders()):
        raise ValueError(
            f"{path} has subfolders, whose lines would have no place in it"
        )
    return qualified_path


def _file_and_folder(uri_col: str) -> Column:
    """Return a scanned file's path and its parent directory, as either may be the input path."""
    decoded = url_decode(replace(uri_col, lit("+"), lit("%2B")))
    file_path = regexp_replace(decoded, r"^(\w+):///", "$1:/")
    return array(file_path, regexp_replace(file_path, "/[^/]*$", ""))


def overwrite_writer(df: DataFrame, path: str, whole: bool = True) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if `path` contains anything but previous output.

    :param whole: if false, use dynamic partition overwrite to replace only the partitions written.
    """
    entries = Location(df.sparkSession, path).names()
    unexpected_entries = [
        name for name in entries if not _OUTPUT_ENTRY_PATTERN.match(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected_entries[0]!r}"
        )
    mode = "static" if whole else "dynamic"
    return df.write.mode("overwrite").option("partitionOverwriteMode", mode)


def write_lines(
    table: Staged,
    line: Column,
    path: str,
    partition_by: Sequence[str] = (),
    lines_per_file: int | None = None,
    whole: bool = True,
) -> None:
    """Write one line per row, ordered by the zero-based ``rank`` column.

    Each `partition_by` value gets a subdirectory with a single file. If `lines_per_file` is set,
    longer files are split into part files that are written in parallel and named in line order.
    """
    if lines_per_file is None:
        lines_per_file = max(table.n_rows, 1)
    elif lines_per_file < 1:
        raise ValueError("lines_per_file must be positive")
    max_rank = table.n_rows - 1
    if partition_by and max_rank >= lines_per_file:
        max_rank = table.rows.agg(F.max("rank")).first()[0]
    n_parts = max(max_rank, 0) // lines_per_file + 1
    if n_parts > _MAX_WRITE_TASKS:
        raise ValueError(
            f"{max_rank + 1} lines need more than {lines_per_file} lines per file"
        )
    parallelism = table.rows.sparkSession.sparkContext.defaultParallelism
    n_buckets = min(parallelism, _MAX_WRITE_TASKS // n_parts) if partition_by else 1
    # Part files are named by partition ID, so later lines must go to higher-numbered partitions.
    partition_id = expr(f"rank DIV {lines_per_file} * {n_buckets}") + pmod(
        F.hash(lit(0), *partition_by), n_buckets
    )
    sorted_lines = (
        table.rows.select(*partition_by, "rank", line.alias("value"))
        .repartitionById(n_parts * n_buckets, partition_id.cast("int"))
        .sortWithinPartitions(*partition_by, "rank")
        .drop("rank")
    )
    writer = overwrite_writer(sorted_lines, path, whole).option(
        "maxRecordsPerFile", lines_per_file
    )
    writer.partitionBy(*partition_by).text(path)
