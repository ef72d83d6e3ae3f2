"""Exact, skew-resistant ranks and running totals that never send a large group to one task.

A window function sorts each group in a single task, so it is applied directly only to tables
measured to fit in one task. Larger tables are split into slices (contiguous sort key ranges).
The window then runs within each slice, offset by the exact total of the preceding slices.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    row_number,
)

from pairsift.functions.columns import ColumnOrName, as_column, nested_literal
from pairsift.plans.joins import lookup
from pairsift.plans.limits import broadcast_bytes, rows_per_task
from pairsift.plans.slicing import with_slices
from pairsift.plans.staging import (
    Staged,
    repartition_for_sort,
    weight_threshold,
    evaluate_once,
    measure,
    stage,
    stage_and_clean_shuffle,
)

_NO_LIMIT = 2**63 - 1


def rank_rows(
    table: Staged,
    order: Sequence[ColumnOrName],
    *,
    by: Sequence[str] = (),
    limit: int | str | None = None,
    name: str = "rank",
    expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    largest_group: int | None = None,
    n_kept: int | None = None,
) -> DataFrame:
    """Assign each row a zero-based rank within its group.

    :param order: non-null ascending sort keys that uniquely identify a row within its group.
    :param by: grouping columns; if empty, the whole table is ranked as one group.
    :param limit: maximum rows per group, as an integer or the name of a column in `by`.
    :param expand: explodes each row of `table` into multiple groups, at most one row per group.
        The exploded table is never materialized.
    :param largest_group: upper bound on group size, if tighter than the row count of `table`.
    :param n_kept: upper bound on the rows retained across all groups, if `expand` adds rows.
    """
    accumulator = _Accumulator(
        order, by, limit, weight=None, n_rows=n_kept or table.n_rows
    )
    if (largest_group or table.n_rows) <= rows_per_task(table.rows.sparkSession):
        ranked_df = accumulator.whole(expand(table.rows))
    else:
        ranked_df = accumulator.sliced(expand(with_slices(table, order)))
    return ranked_df.withColumn(name, expr("_total - 1L")).drop("_total")


def running_total(
    table: Staged,
    weight: str,
    order: Sequence[ColumnOrName],
    *,
    by: Sequence[str] = (),
    limit: int | None = None,
    name: str = "running_total",
) -> DataFrame:
    """Add the inclusive running sum of a positive column, dropping rows once it exceeds `limit`."""
    accumulator = _Accumulator(order, by, limit, weight, table.n_rows)
    if table.n_rows <= rows_per_task(table.rows.sparkSession):
        totals_df = accumulator.whole(table.rows)
    else:
        totals_df = accumulator.sliced(with_slices(table, order))
    return totals_df.withColumnRenamed("_total", name)


class _Accumulator:
    """Compute ``_total``, the running sum of `weight` (or row count if unset), up to the limit."""

    def __init__(
        self,
        order: Sequence[ColumnOrName],
        by: Sequence[str],
        limit: int | str | None,
        weight: str | None,
        n_rows: int,
    ):
        self.n_rows = n_rows
        self.order = order
        self.by = by
        self.limit = as_column(_NO_LIMIT if limit is None else limit)
        self.sum = F.sum(weight) if weight else count("*")
        self.running_sum = F.sum(weight) if weight else row_number()

    def whole(self, df: DataFrame) -> DataFrame:
        """Compute totals when each group fits in one task. An ungrouped table is a single slice."""
        if self.by:
            return self._within(
                repartition_for_sort(df, self.n_rows, *self.by), self.by
            )
        return self._within(evaluate_once(df, _slice=lit(0)), ["_slice"]).drop("_slice")

    def sliced(self, df: DataFrame) -> DataFrame:
        """Compute totals for groups of any size. Requires ``_slice`` and ``_band`` columns."""
        df = self._offsets_in_groups(df) if self.by else self._offsets_in_table(df)
        partition_cols = [*self.by, "_slice"]
        df = repartition_for_sort(
            df.where(col("_offset") < self.limit), self.n_rows, *partition_cols
        )
        return (
            self._within(df, partition_cols)
            .withColumn("_total", expr("_offset + _total"))
            .where(col("_total") <= self.limit)
            .drop("_slice", "_band", "_offset")
        )

    def _within(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals_df = df.withColumn("_total", self.running_sum.over(cumulative_window))
        return totals_df.where(col("_total") <= self.limit)

    def _offsets_in_table(self, df: DataFrame) -> DataFrame:
        """Add ``_offset``, the total of all preceding slices, by collecting one sum per slice."""
        slice_sums = dict(df.groupBy("_slice").agg(self.sum).collect())
        ordered_sums = (
            slice_sums.get(index, 0) for index in range(max(slice_sums, default=0))
        )
        offsets = nested_literal(
            list(accumulate(ordered_sums, initial=0)), "array<long>"
        )
        return df.withColumn("_offset", get(offsets, "_slice"))

    def _offsets_in_groups(self, df: DataFrame) -> DataFrame:
        """Prune bands beyond the limit and add ``_offset`` for groups that still exceed one task.

        Every other group collapses to a single slice, numbered -1. These passes only aggregate,
        so pruned rows are never sorted.
        """
        large_groups = self._large_groups(df)
        # A null-safe join uses two join keys per column, so Spark cannot use LongHashedRelation.
        null_safe = any(df.schema[column].nullable for column in self.by)
        df = (
            lookup(df, large_groups, self.by, "left", null_safe)
            .where("_last_band IS NULL OR _band <= _last_band")
            .withColumn("_slice", expr("if(_is_hot, _slice, -1)"))
            .select(*df.columns)
        )
        if not large_groups.facts["any_hot"]:
            return df.withColumn("_offset", lit(0))
        offsets_df = self._offsets(df.where("_slice >= 0"), "_slice").drop("_rows")
        df = lookup(df, stage(offsets_df), [*self.by, "_slice"], "left", null_safe=True)
        return df.withColumn("_offset", coalesce("_offset", lit(0)))

    def _large_groups(self, df: DataFrame) -> Staged:
        """Return groups that exceed the limit or one task, with the last band each one needs.

        Bands have low cardinality, so partial aggregation by group and band keeps the shuffle small.
        If the result is too large to broadcast, omit the groups that fit in one task and prune the
        fewest rows: joining on them would shuffle every row just to drop a few.
        """
        max_task_rows = rows_per_task(df.sparkSession)
        groups_df = (
            self._offsets(df, "_band")
            .withColumn("_is_needed", col("_offset") < self.limit)
            .groupBy(*self.by)
            .agg(
                expr("max(if(_is_needed, _band, -1)) AS _last_band"),
                expr(f"sum(if(_is_needed, _rows, 0)) > {max_task_rows} AS _is_hot"),
                expr(f"sum(_rows) > {max_task_rows} AS _is_large"),
                expr("sum(if(_is_needed, 0, _rows)) AS _n_cut"),
            )
            .where("_is_hot OR _n_cut > 0")
        )
        any_hot = bool_or("_is_hot")
        table = stage_and_clean_shuffle(groups_df, any_hot=any_hot)
        if (
            not table.is_small
            and (max_bytes := broadcast_bytes(df.sparkSession) // 2) > 0
        ):
            threshold = weight_threshold(table, "_n_cut", max_bytes)
            table = measure(
                table.rows.where(f"_is_large OR _n_cut >= {threshold}"), any_hot=any_hot
            )
        return table.select(*self.by, "_last_band", "_is_hot")

    def _offsets(self, df: DataFrame, bucket_col: str) -> DataFrame:
        """Return the row count and the total of preceding buckets for each group and bucket."""
        sums_df = df.groupBy(*self.by, bucket_col).agg(
            count("*").alias("_rows"), self.sum.alias("_sum")
        )
        cumulative_sum = F.sum("_sum").over(
            Window.partitionBy(*self.by).orderBy(bucket_col)
        )
        return sums_df.withColumn("_offset", cumulative_sum - col("_sum")).drop("_sum")
