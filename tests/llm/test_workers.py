import pyarrow as pa

from pairsift.llm.workers import limit_arrow_batch_bytes


def test_arrow_batch_limit_applies_only_inside_context(spark):
    def get_batch_sizes() -> list[int]:
        def count_rows(batches):
            return (pa.record_batch({"n": [batch.num_rows]}) for batch in batches)

        texts_df = spark.range(100, numPartitions=1).selectExpr(
            "repeat('x', 1000) AS text"
        )
        return [row.n for row in texts_df.mapInArrow(count_rows, "n long").collect()]

    with limit_arrow_batch_bytes(spark, n_bytes=10_000):
        assert get_batch_sizes() == [10] * 10
    assert get_batch_sizes() == [100]
