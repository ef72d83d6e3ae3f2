"""Exact top-k search by inner product, using histogram-based radix selection of the k-th score.

Queries and candidates are hash-partitioned into blocks, and a task scores one block against
another. Each pass aggregates a histogram of every query's scores over the range known to contain
its k-th score, which resolves eight more bits of that score. A final pass keeps the scores at or
above it. Scores are recomputed in each pass, which is cheaper than storing or shuffling them.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from pairsift.llm.workers import ship_package
from pairsift.plans.staging import Staged, stage_and_clean_shuffle

_BITS_PER_PASS = 8
_N_BINS = 2**_BITS_PER_PASS
_MAX_SCORE = 2**62 - 1
_MAX_EXACT_DOUBLE = 2**52

# Tiles of any size are processed in matrix products of a few megabytes each.
_SCORES_PER_PRODUCT = 2**20
_MAX_QUERIES_PER_PRODUCT = 64
_MIN_BLOCK_ROWS = 4096
_MAX_BLOCK_ROWS = 2**16
_BLOCK_BYTES = 32 * 2**20
_TILES_PER_CORE = 4


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to the long range; null if not finite."""

    def quantize_component(component: Column) -> Column:
        x = component.cast("double")
        return when(F.abs(x) < math.inf, floor(scale * x))

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top `k`.

    Both tables have ``vec_id`` and an integer ``vector``; other columns are ignored. Self-matches
    are excluded and ties go to the smaller id. With fewer than `k` candidates, all are returned.

    Rows with a null id, vector or component are dropped. Ids are deduplicated, keeping the smallest
    vector. Shorter vectors are zero-padded, and scores are clamped to plus or minus 2**62 - 1. If
    either table is empty, so is the result.

    :param block_rows: rows per block, by default from :func:`choose_block_rows`. It does not affect
        the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(queries.sparkSession)
    queries = _stage_valid_vectors(queries)
    candidates = _stage_valid_vectors(candidates)
    tiles = _Tiles(queries, candidates, block_rows)

    # `prefix` holds the known leading bits of the k-th score, and `wanted` the number of scores
    # with that prefix that belong in the top k.
    searches = queries.rows.selectExpr(
        "vec_id AS query_id", "vector", "0L prefix", f"{k}L wanted"
    )
    staged = queries
    for shift in reversed(range(0, (2 * tiles.offset).bit_length(), _BITS_PER_PASS)):
        histograms = tiles.map(
            searches, _make_histogram_reducer(shift), ("query_id", "bin", "n")
        )
        refined = stage_and_clean_shuffle(_narrow_searches(searches, histograms))
        staged.free()
        staged, searches = refined, refined.rows

    top_scores = tiles.map(
        searches, _select_top_scores, ("query_id", "vec_id", "score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        top_scores.withColumn("rank", rank)
        .where(col("rank") <= k)
        .select(
            "query_id", "rank", "vec_id", (col("score") - tiles.offset).alias("score")
        )
    )


def choose_block_rows(n_pairs: int, n_dims: int, n_cores: int) -> int:
    """Return the largest block size that fits in a task and still leaves a few tiles per core.

    A vector is shuffled once for each block of the other table, so larger blocks move less data.
    """
    parallelism_cap = max(
        math.isqrt(n_pairs // (_TILES_PER_CORE * n_cores)), _MIN_BLOCK_ROWS
    )
    return min(parallelism_cap, _MAX_BLOCK_ROWS, _BLOCK_BYTES // (8 * n_dims + 8) + 1)


def _stage_valid_vectors(df: DataFrame) -> Staged:
    vectors = (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
        )
        .where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return stage_and_clean_shuffle(
        vectors,
        norm=expr(
            "coalesce(sqrt(max(aggregate(vector, 0D, (s, x) -> s + double(x) * x))), 0)"
        ),
        width=expr("coalesce(max(size(vector)), 0)"),
    )


def _narrow_searches(searches: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each search to the bin containing its k-th score, falling back to its lowest bin."""
    running_count = F.sum("n").over(Window.partitionBy("query_id").orderBy(desc("bin")))
    bins = (
        histograms.groupBy("query_id", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", running_count - col("n"))
        .groupBy("query_id")
        .agg(collect_list(struct("bin", "above")).alias("bins"))
    )
    return (
        searches.join(bins, "query_id")
        .withColumn("chosen", expr("array_min(filter(bins, b -> b.above < wanted))"))
        .selectExpr(
            "query_id",
            "vector",
            f"prefix * {_N_BINS} + chosen.bin AS prefix",
            "wanted - chosen.above AS wanted",
        )
    )


# Takes a batch of searches, the candidate ids in ascending order, and their score matrix.
_Reducer = Callable[
    [dict[str, np.ndarray], np.ndarray, np.ndarray], tuple[np.ndarray, ...]
]


def _make_histogram_reducer(shift: int) -> _Reducer:
    def build_histogram(
        searches: dict[str, np.ndarray], _: np.ndarray, scores: np.ndarray
    ) -> tuple:
        # Underflow and overflow bins collect the out-of-range scores.
        bins = (scores >> shift) - (searches["prefix"] * _N_BINS)[:, None]
        np.clip(bins, -1, _N_BINS, out=bins)
        bins += np.arange(len(bins))[:, None] * (_N_BINS + 2) + 1
        counts = np.bincount(bins.ravel(), minlength=len(bins) * (_N_BINS + 2))
        counts = counts.reshape(len(bins), -1)[:, 1:-1]
        # Bins outside this tile's local top k cannot contain the global k-th score.
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, top_bins = np.nonzero(
            (counts > 0) & (n_above < searches["wanted"][:, None])
        )
        return searches["query_id"][rows], top_bins, counts[rows, top_bins]

    return build_histogram


def _select_top_scores(
    searches: dict[str, np.ndarray], ids: np.ndarray, scores: np.ndarray
) -> tuple:
    """Select the scores above the k-th score, plus only as many ties as the top k could need."""
    kth_score = searches["prefix"][:, None]
    is_tie = scores == kth_score
    is_tie &= is_tie.cumsum(axis=1) <= searches["wanted"][:, None]
    rows, columns = np.nonzero((scores > kth_score) | is_tie)
    return searches["query_id"][rows], ids[columns], scores[rows, columns]


class _Tiles:
    """The cross product of query blocks and candidate blocks. `offset` is added to every score."""

    def __init__(self, queries: Staged, candidates: Staged, block_rows: int | None):
        score_bound = 1.001 * queries.facts["norm"] * candidates.facts["norm"]
        self.offset = min(int(score_bound) + 1, _MAX_SCORE)
        self._width = max(queries.facts["width"], candidates.facts["width"])
        if block_rows is None:
            n_cores = queries.rows.sparkSession.sparkContext.defaultParallelism
            block_rows = choose_block_rows(
                queries.n_rows * candidates.n_rows, self._width, n_cores
            )
        self._n_query_blocks = queries.n_rows // block_rows + 1
        self._n_candidate_blocks = candidates.n_rows // block_rows + 1
        self._candidates = candidates.rows

    def map(
        self, searches: DataFrame, reducer: _Reducer, output_cols: tuple[str, ...]
    ) -> DataFrame:
        """Apply `reducer` to the scores of every tile and return its output as long columns."""
        offset, n_dims = self.offset, self._width
        schema = pa.schema([(name, pa.int64()) for name in output_cols])

        def reduce_tile(search_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            score_blocks = _iter_score_blocks(
                search_block, candidate_block, n_dims, offset
            )
            batches = [
                pa.record_batch(list(reducer(*block)), schema) for block in score_blocks
            ]
            return pa.Table.from_batches(batches, schema)

        def assign_block(id_col: str, n_blocks: int) -> Column:
            return pmod(xxhash64(id_col), lit(n_blocks))

        def explode_blocks(n_blocks: int) -> Column:
            return expr(f"explode(sequence(0L, {n_blocks - 1}L))")

        n_i = self._n_query_blocks
        n_j = self._n_candidate_blocks
        left = searches.select(
            "*",
            assign_block("query_id", n_i).alias("i"),
            explode_blocks(n_j).alias("j"),
        )
        right = self._candidates.select(
            "*", explode_blocks(n_i).alias("i"), assign_block("vec_id", n_j).alias("j")
        )
        # Tiles are small but compute-heavy, so Spark must not coalesce partitions by size.
        n_partitions = int(
            searches.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_tasks = min(4 * n_i * n_j, n_partitions)
        tile_key = ("i", "j")
        left, right = (
            side.repartition(n_tasks, *tile_key).groupBy(*tile_key)
            for side in (left, right)
        )
        return left.cogroup(right).applyInArrow(
            reduce_tile, ", ".join(f"{n} long" for n in output_cols)
        )


def _iter_score_blocks(
    searches: pa.Table, candidates: pa.Table, n_dims: int, offset: int
) -> Iterator[tuple]:
    """Yield reducer arguments for small batches of searches. Self-matches get a score of -1."""
    if not searches.num_rows or not candidates.num_rows:
        return
    dtype = np.float64 if offset < _MAX_EXACT_DOUBLE else object
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    candidate_matrix = _to_matrix(candidates, n_dims).astype(dtype).T
    query_matrix = _to_matrix(searches, n_dims)
    search_state = {
        name: searches[name].to_numpy() for name in ("query_id", "prefix", "wanted")
    }
    batch_size = min(_SCORES_PER_PRODUCT // len(ids) + 1, _MAX_QUERIES_PER_PRODUCT)
    for start in range(0, searches.num_rows, batch_size):
        batch = {
            name: values[start : start + batch_size]
            for name, values in search_state.items()
        }
        products = (
            query_matrix[start : start + batch_size].astype(dtype) @ candidate_matrix
        )
        scores = products.clip(-offset, offset).astype(np.int64) + offset
        scores[batch["query_id"][:, None] == ids] = -1
        yield batch, ids, scores


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    has_value = np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix
