"""Working folders under the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from pairsift.filesystem import ManagedDirectory

_application_folders: dict[tuple[str, str], ManagedDirectory] = {}
_scope_folder: ContextVar[ManagedDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It may be unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the current scope (or application, if none) ends."""
    scratch_dir = _scope_folder.get() or _application_folder(spark)
    return f"{scratch_dir.path}/{prefix}-{uuid.uuid4().hex}"


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted at application exit, regardless of the current scope."""
    return f"{_application_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged inside the block on exit. Required for long-running streams."""
    scratch_dir = _create_scratch_folder(spark)
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scratch_dir.remove()


def _application_folder(spark: SparkSession) -> ManagedDirectory:
    cache_key = (spark.sparkContext.applicationId, get_scratch_root(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = _create_scratch_folder(spark)
    return _application_folders[cache_key]


def _create_scratch_folder(spark: SparkSession) -> ManagedDirectory:
    scratch_dir = ManagedDirectory(
        spark, f"{get_scratch_root(spark)}/pairsift-{uuid.uuid4().hex}"
    )
    scratch_dir.remove_at_exit()
    return scratch_dir
