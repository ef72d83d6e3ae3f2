"""A ``foreachBatch`` sink that commits each micro-batch as one version of the output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairsift.plans.scratch import scratch_scope
from pairsift.sources.versions import VersionedTables

BatchHandler = Callable[[DataFrame, VersionedTables], None]


def stream_tables(spark: SparkSession, out: str) -> VersionedTables:
    """Open the stream's tables under `out`, as of its last committed batch."""
    return VersionedTables(spark, f"{out}/tables")


def commit_batches(
    stream_df: DataFrame, handler: BatchHandler, out: str, interval: str | None
) -> StreamingQuery:
    """Start a query that writes each batch of new or updated rows via `handler`, exactly once.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    detected and not written again.
    """
    spark = stream_df.sparkSession
    tables = stream_tables(spark, out)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = tables.notes.get("batch_no", -1)
        if batch_id < last_batch_id:
            raise ValueError(
                f"the checkpoint under {out} is older than the tables beside it"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be executed, or the state store would miss its updates.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(spark):
            handler(batch_df, tables)
            tables.commit(batch_no=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**trigger)
        .start()
    )
