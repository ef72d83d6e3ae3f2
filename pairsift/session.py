"""SparkSession factories with default settings for pairsift jobs."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same steps many times, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state retains every key seen and may not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session(
    app_name: str = "pairsift", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Its master and resources come from ``spark-submit``."""
    options = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def local_session(cores: int, memory: str = "4g", attempts: int = 1) -> SparkSession:
    """Get or create a local-mode SparkSession that tries each task up to `attempts` times."""
    settings = {
        "spark.master": f"local[{cores},{attempts}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # The default page size targets gigabyte-scale tasks, and every sort has to zero a page.
        "spark.buffer.pageSize": "4m",
    }
    return get_session(settings=settings)
