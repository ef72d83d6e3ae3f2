"""Helpers for running this package's Arrow and NumPy code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pairsift.filesystem import Location
from pairsift.functions.columns import quote_identifier
from pairsift.plans.limits import changed_setting
from pairsift.plans.scratch import application_scratch_path

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package = Path(__file__).parents[1]
    # A package imported from an archive has already been shipped by spark-submit.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        target = Location(spark, application_scratch_path(spark, package.name) + ".zip")
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.qualified())
    _shipped_app_ids.add(sc.applicationId)


def limit_arrow_batch_bytes(
    spark: SparkSession, n_bytes: int = 4 * 2**20
) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about `n_bytes` for jobs run inside the context.

    Every Python operator in a task holds several copies of a batch, all outside the JVM heap.
    """
    return changed_setting(spark, _MAX_BATCH_BYTES_CONF, str(n_bytes))


def slice_by_bytes(texts: pa.Array, n_bytes: int = 2**20) -> Iterator[slice]:
    """Split a batch into slices of about `n_bytes` of text, to bound peak memory use."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // n_bytes)) + 1
    return map(slice, [0, *boundaries.tolist()], [*boundaries.tolist(), len(texts)])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of `batches` as tuples. Each batch needs a non-null ``text`` column."""
    for batch in batches:
        for part in slice_by_bytes(batch["text"]):
            yield from zip(
                *(column.to_pylist() for column in batch[part].columns), strict=True
            )


def apply_per_text(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: list[Column],
    schema_ddl: str,
    columns_of: DataFrame | None = None,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `func` to each row's `input_cols`, text first.

    Only the input columns are sent to Python, in Arrow batches. If `df` is a join, `columns_of` is
    the side whose columns are kept.
    """
    return apply_per_slice(df, partial(map, func), input_cols, schema_ddl, columns_of)


def apply_per_slice(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: list[Column],
    schema_ddl: str,
    columns_of: DataFrame | None = None,
    n_bytes: int = 2**20,
) -> DataFrame:
    """Like :func:`apply_per_text`, but call `func` with lists holding about `n_bytes` of text."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        parts = (
            pa.array(list(func(*(c[part].to_pylist() for c in columns))), arrow_type)
            for part in slice_by_bytes(columns[0], n_bytes)
        )
        return pa.concat_arrays(list(parts))

    results = arrow_udf(apply, schema)(*input_cols)
    passthrough_cols = columns_except(
        df if columns_of is None else columns_of, schema.names
    )
    # Wrapping the UDF in a generator stops Spark from duplicating it into downstream filters.
    return df.select(*passthrough_cols, inline(array(results)))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names`, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        df[quote_identifier(name)]
        for name in df.columns
        if name.lower() not in excluded
    ]
