"""Bin packing of document pieces into as few training sequences as possible, without splitting."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    collect_list,
    concat,
    expr,
    get,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from pairsift.functions.columns import nested_literal
from pairsift.llm.packing_plan import plan_packing
from pairsift.llm.workers import columns_except, ship_package
from pairsift.plans.staging import stage

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SALT_BUCKETS_PER_PARTITION = 4


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    small_fractions: tuple[float, ...] = (0.42, 1 / 3, 1 / 4),
    n_groups: int = 256,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    The packing plan is built from a histogram of piece lengths; see
    :func:`pairsift.llm.packing_plan.linear_grouping` for the last two parameters. Each piece's
    placement is then derived from its rank. Sequences are numbered from 0 and filled contiguously.

    Duplicate rows and rows with null ids are each placed separately. Pieces of equal length are
    ordered by a hash of their ids. Pieces whose length is null, below 1 or above `capacity` get a
    null placement. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    staged_df = stage(
        pieces.select(
            expr(f"int(if(length BETWEEN 1 AND {capacity}, length, 0)) AS length"),
            xxhash64("doc_id", "piece").alias("lot"),
            struct(*columns_except(pieces, _PLACEMENT_COLUMNS)).alias("row"),
        )
    ).rows
    length_counts = dict(staged_df.groupBy("length").count().collect())
    valid_counts = {length: n for length, n in length_counts.items() if length}
    plan_bc = spark.sparkContext.broadcast(
        plan_packing(valid_counts, capacity, small_fractions, n_groups)
    )

    @arrow_udf("sequence_id long, offset long")
    def locate(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            plan_bc.value.locate(ranks.to_numpy()), _PLACEMENT_COLUMNS
        )

    ranked_df = _rank_by_length(staged_df.where("length > 0"), valid_counts, capacity)
    packed_df = ranked_df.select("row.*", inline(array(locate("rank"))))
    if 0 not in length_counts:
        return packed_df
    return packed_df.unionByName(
        staged_df.where("length = 0").select("row.*"), allowMissingColumns=True
    )


def _rank_by_length(
    df: DataFrame, length_counts: dict[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based ``rank`` in descending order of length.

    To avoid skew, frequent lengths are salted into buckets that are numbered separately. There are
    at most `capacity` buckets, plus a few per shuffle partition.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_size = (
        sum(length_counts.values()) // (_SALT_BUCKETS_PER_PARTITION * n_partitions) + 1
    )
    bucket_ranges, n_buckets = [], 0
    for length in range(capacity, 0, -1):
        bucket_ranges.append(
            {
                "first": n_buckets,
                "count": length_counts.get(length, 0) // target_size + 1,
            }
        )
        n_buckets += bucket_ranges[-1]["count"]
    bucket_range = get(
        nested_literal(bucket_ranges, "array<struct<first: int, count: int>>"),
        capacity - df.length,
    )
    df = df.withColumn(
        "share",
        (bucket_range["first"] + pmod("lot", bucket_range["count"])).cast("int"),
    )

    bucket_sizes = dict(df.groupBy("share").count().collect())
    bucket_offsets = [0]
    for bucket in range(n_buckets):
        bucket_offsets.append(bucket_offsets[-1] + bucket_sizes.get(bucket, 0))
    # Break ties between equal ids by row content so numbering is deterministic across task retries.
    # Maps are not orderable, so rows containing one are compared as strings.
    tiebreaker = df.row.cast("string") if "map<" in dict(df.dtypes)["row"] else df.row
    row_number = F.row_number().over(
        Window.partitionBy("share").orderBy("lot", tiebreaker)
    )
    return df.withColumn(
        "rank",
        get(nested_literal(bucket_offsets, "array<long>"), "share") + row_number - 1,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Group packed pieces by ``sequence_id`` into concatenated ``ids`` and ordered ``pieces``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_df.where("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(sorted_pieces.alias("parts")).select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
