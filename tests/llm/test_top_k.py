import math
import random

import pytest
from pyspark.sql.functions import col, lit

from pairsift.llm.top_k import choose_block_rows, quantize, top_k_search

SCHEMA = "vec_id long, vector array<long>"


def brute_force(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    def score(a: int, b: int) -> int:
        dot_product = sum(x * y for x, y in zip(vectors[a], vectors[b], strict=False))
        return max(min(dot_product, 2**62 - 1), 1 - 2**62)

    return [
        (query, rank + 1, neighbor, -neg_score)
        for query in sorted(vectors)
        if query % 3 == 0
        for rank, (neg_score, neighbor) in enumerate(
            sorted(
                (-score(query, other), other) for other in vectors if other != query
            )[:k]
        )
    ]


def search(spark, rows: list[tuple], k: int, block_rows: int = 16) -> list[tuple]:
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"score": lit(1), "i": lit(2)})
    neighbors = top_k_search(df.where("vec_id % 3 = 0"), df, k, block_rows)
    return sorted(map(tuple, neighbors.collect()))


@pytest.mark.parametrize(("magnitude", "k"), [(1, 7), (40, 5), (40, 500), (10**8, 3)])
def test_matches_brute_force_with_duplicate_vectors(spark, magnitude, k):
    rng = random.Random(magnitude)
    vectors = {
        i: [rng.randint(-magnitude, magnitude) for _ in range(6)]
        for i in range(-30, 60)
    }
    vectors |= dict.fromkeys(rng.sample(sorted(vectors), 30), vectors[0])
    assert search(spark, list(vectors.items()), k) == brute_force(vectors, k)


def test_edge_case_rows(spark):
    valid = {0: [1, 2], 1: [], 2: [5], 3: [-1, -1, 9], 4: [2**62, 1], 6: [-4, 0]}
    ignored = [(None, [9, 9]), (9, None), (12, [1, None]), (2, [5]), (2, [6])]
    assert search(spark, [*valid.items(), *ignored], 4) == brute_force(valid, 4)


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (2, [1])]])
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 3) == []


def test_block_size_grows_with_input_up_to_task_limit():
    small, medium, large = (
        choose_block_rows(n, 64, n_cores=100) for n in (10**6, 10**11, 10**18)
    )
    assert small < medium < large < 2**25 / (8 * 64)
    assert 10**11 / medium**2 >= 100
    assert choose_block_rows(10**18, 4096, n_cores=100) <= 2**25 / (8 * 4096)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.99, -0.001, 1e300, math.nan, -math.inf, None]
    vectors = spark.createDataFrame([(values,)], "v array<double>")
    row = vectors.select(quantize(col("v"), 64)).first()
    assert row[0] == [63, -1, 2**63 - 1, None, None, None]
