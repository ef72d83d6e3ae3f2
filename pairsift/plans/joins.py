"""Joins between a large table and a staged table, whose measured size determines the strategy."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from pairsift.plans.limits import rows_per_task
from pairsift.plans.staging import Staged, evaluate_once, stage

# Any key outside the 100,000 most frequent accounts for less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
_MAX_SALTS = 10_000
_SAMPLED_ROWS_PER_TASK = 20
_STREAM_SALTS = 32

# Maximum size of a broadcast key bitmap, in 64-bit words.
_MAX_BITMAP_WORDS = 2**22


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. Pass the largest first.

    Spark 4.1 may plan a union of co-partitioned inputs as if it preserved their partitioning,
    then execute it without doing so. A no-op ``coalesce`` hides the partitioning from the planner.
    """
    first, *others = dfs
    return reduce(
        DataFrame.unionByName, (df.coalesce(2**31 - 1) for df in others), first
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality. Supports inner, left, semi and anti."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = rows.join(other.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def pick_rows(rows: DataFrame, table: Staged, keys: Sequence[str]) -> DataFrame:
    """Perform a selective inner join with `table`, assuming `rows` has no hot keys.

    If the table is too large to broadcast, most unmatched rows are filtered out before the shuffle.
    """
    if not table.is_small:
        rows = drop_sure_misses(rows, table, keys)
    return rows.join(table.join_side(), list(keys))


def lookup(
    rows: DataFrame,
    table: Staged,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Inner- or left-join `table` to `rows`, whose join keys may be arbitrarily skewed.

    The table is broadcast if its measured size is small. Otherwise both sides are shuffled: hot
    keys are salted, and the table's rows for those keys are replicated for every salt value.
    Streams cannot be sampled for hot keys, so all their keys are salted uniformly.
    """
    join = null_safe_join if null_safe else DataFrame.join
    if table.is_small:
        return join(rows, table.join_side(), list(keys), how)

    key_hash = _key_hash(rows, keys)
    hot_keys = None if rows.isStreaming else _hot_keys(rows, key_hash)
    if how == "inner":
        rows = drop_sure_misses(rows, table, keys)

    def with_salt_count(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn("_salts", lit(_STREAM_SALTS))
        return (
            df.withColumn("_key_hash", key_hash)
            .join(broadcast(hot_keys), "_key_hash", "left")
            .select(*df.columns, coalesce("_salts", lit(1)).alias("_salts"))
        )

    # Derive the salt from the row's values so partitioning is deterministic across task retries.
    scalar_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = pmod(F.hash(*scalar_cols), col("_salts"))
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted = evaluate_once(with_salt_count(rows), _salt=salt).drop("_salts")
    replicated = (
        with_salt_count(table.rows).withColumn("_salt", all_salts).drop("_salts")
    )
    return join(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in `rows` so both sides hash consistently."""
    return xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))


def _hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Sample for keys that exceed the per-task row limit. Return their hashes and salt counts."""
    max_task_rows = rows_per_task(rows.sparkSession)
    samples_per_task = min(max_task_rows, _SAMPLED_ROWS_PER_TASK)
    n_salts = least(ceil(count("*") / samples_per_task), lit(_MAX_SALTS))
    return stage(
        rows.select(key_hash.alias("_key_hash"))
        .sample(samples_per_task / max_task_rows, seed=0)
        .groupBy("_key_hash")
        .agg(n_salts.cast("int").alias("_salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    ).rows


def drop_sure_misses(rows: DataFrame, table: Staged, keys: Sequence[str]) -> DataFrame:
    """Prefilter `rows` with a bounded-size, single-hash Bloom filter of the table's join keys."""
    if table.n_rows > 64 * _MAX_BITMAP_WORDS:
        return rows
    key_hash = _key_hash(rows, keys)
    n_words = min(table.n_rows + 1, _MAX_BITMAP_WORDS)
    word_index = expr(f"pmod(shiftright(_key_hash, 6), {n_words}) AS _word")
    bitmask = "shiftleft(1L, int(_key_hash & 63))"
    bitmap = (
        table.rows.select(key_hash.alias("_key_hash"))
        .groupBy(word_index)
        .agg(expr(f"bit_or({bitmask}) AS _bits"))
    )
    return (
        evaluate_once(rows, _key_hash=key_hash)
        .select("*", word_index)
        .join(broadcast(bitmap), "_word")
        .where(f"_bits & {bitmask} <> 0")
        .select(*rows.columns)
    )
