from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from pairsift.plans.limits import BROADCAST_BYTES, ROWS_PER_TASK
from pairsift.session import local_session
from tests import samples


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=2, attempts=2)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["small-data plan", "large-data plan"])
def either_plan(
    request: pytest.FixtureRequest, configure: Callable[[str, object], None]
) -> None:
    """Run a test with default limits, and again with broadcasts disabled and tiny partitions."""
    if request.param == "large-data plan":
        configure(BROADCAST_BYTES, 0)
        configure(ROWS_PER_TASK, 10)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the tables in :mod:`tests.samples` to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward tables")
    for name, rows in samples.TABLES.items():
        samples.add_file(data_dir, name, rows)
    return str(data_dir)
