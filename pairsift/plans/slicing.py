"""Bucket rows into sort key ranges (slices) of roughly equal size without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit, struct, when
from pyspark.sql.types import ArrayType

from pairsift.functions.columns import ColumnOrName, as_column, nested_literal
from pairsift.plans.limits import rows_per_task
from pairsift.plans.staging import Staged, evaluate_once

# There are 2 ** levels slices, from 64 to 8,192, so the sample has about 130,000 keys at most.
_MIN_LEVELS = 6
_MAX_LEVELS = 13
_SAMPLED_ROWS_PER_SLICE = 16


def with_slices(table: Staged, sort_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``_slice`` and ``_band`` ids, both non-decreasing in `sort_cols` order.

    Slice boundaries are sampled and embedded in the plan as literals, so slice assignment is
    deterministic across reads. Each band contains twice as many slices as the previous one.
    """
    target_slices = 4 * table.n_rows // rows_per_task(table.rows.sparkSession)
    n_levels = min(max(target_slices.bit_length(), _MIN_LEVELS), _MAX_LEVELS)
    sample_size = 2**n_levels * _SAMPLED_ROWS_PER_SLICE
    sort_key = struct(
        *(as_column(key).alias(f"key{i}") for i, key in enumerate(sort_cols))
    )
    keys_df = table.rows.select(sort_key)
    sampled_rows = keys_df.sample(
        sample_size / max(table.n_rows, sample_size), seed=0
    ).collect()
    sample = [row[0].asDict() for row in sorted(sampled_rows)]

    # Unroll the binary search so Spark can generate code for it: each level splits every slice
    # at the median of its sampled keys.
    df = evaluate_once(table.rows, _key=sort_key, _level0=lit(0))
    for level in range(n_levels):
        n_slices = 2 ** (level + 1)
        medians = [
            sample[len(sample) * i // n_slices] for i in range(1, n_slices, 2) if sample
        ]
        median = get(
            nested_literal(medians, ArrayType(keys_df.schema[0].dataType)),
            f"_level{level}",
        )
        slice_id = expr(f"2 * _level{level}") + when(
            median <= expr("_key"), 1
        ).otherwise(0)
        df = evaluate_once(df, **{f"_level{level + 1}": slice_id})
    df = evaluate_once(df, _band=expr(f"length(bin(_level{n_levels} + 1))"))
    return df.select(*table.rows.columns, expr(f"_level{n_levels} AS _slice"), "_band")
