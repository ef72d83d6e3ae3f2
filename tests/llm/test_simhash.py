import random
from itertools import combinations, pairwise

import pytest

from pairsift.llm.components import connected_components
from pairsift.llm.simhash import (
    CountGrid,
    drop_near_duplicates,
    group_near_duplicates,
    find_near_pairs,
)
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, edge_case_documents, random_text


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    ("segment_bits", "distance"), [(2, 2), (4, 2), (8, 3), (32, 1), (2, 0)]
)
def test_range_join_finds_all_pairs_within_hamming_distance(
    spark, segment_bits, distance
):
    rng = random.Random(segment_bits)
    hashes = [0, 2**64 - 1, 3 << 62, 1 << 63, rng.getrandbits(64)]
    for _ in range(300):
        flips = rng.sample(
            [0, 1, 2, 3, 30, 31, 32, 61, 62, 63, rng.randrange(4, 30)], 2
        )
        hashes.append(
            rng.choice(hashes) ^ 1 << flips[0] ^ rng.getrandbits(1) << flips[1]
        )
    df = spark.createDataFrame(
        [(to_signed_int64(h),) for h in set(hashes)], "fingerprint long"
    )
    expected = {
        (
            max(to_signed_int64(a), to_signed_int64(b)),
            min(to_signed_int64(a), to_signed_int64(b)),
        )
        for a, b in combinations(set(hashes), 2)
        if (a ^ b).bit_count() <= distance
    }
    actual = find_near_pairs(df, distance, CountGrid(segment_bits)).collect()
    assert set(map(tuple, actual)) == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [*pairwise(range(40)), *((i, 199) for i in range(100, 199))]
    edges += [tuple(sorted(rng.sample(range(200, 300), 2))) for _ in range(70)]
    expected = brute_force.least_reachable(list(range(300)), edges)
    actual = connected_components(
        spark.createDataFrame(edges, "low long, high long")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_near_duplicates_are_grouped_transitively(spark, many_shards):
    rng = random.Random(5)
    words, docs = random_text(rng, 900).split(), []
    for doc_id in rng.sample(range(1000), 40):
        words[rng.randrange(len(words))] = f"Edit{doc_id}"
        docs.append((doc_id, " ".join(words)))
    hashes = {doc_id: brute_force.fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    expected = brute_force.least_reachable(list(hashes), edges)
    assert any((hashes[a] ^ hashes[b]).bit_count() > 2 for a, b in expected.items())
    rows = group_near_duplicates(make_documents_df(spark, docs)).collect()
    assert {row.doc_id: row.component_id for row in rows} == expected


def test_edge_case_rows(spark):
    docs = edge_case_documents()
    hashes = [to_signed_int64(brute_force.fingerprint(text)) for _, text in docs]
    rows = group_near_duplicates(
        make_documents_df(spark, docs, clashing=True)
    ).collect()
    expected = [(doc_id, bits) for (doc_id, _), bits in zip(docs, hashes, strict=True)]
    assert sorted([row[:2] for row in rows], key=str) == sorted(expected, key=str)
    assert {row.component_id for row in rows if row.fingerprint == 0} == {1}
    assert {row.component_id for row in rows if row.doc_id is None} == {1, 6}


def test_dedup_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(2)
    first, second, third = (random_text(rng, 40) for _ in range(3))
    docs = [
        (5, first),
        (4, first),
        (4, first),
        (None, first),
        (4, second),
        (None, third),
    ] * 2
    input_df = make_documents_df(spark, docs, clashing=True)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    expected = [(4, first), (4, second), (None, third)]
    assert sorted([row[:2] for row in deduped_df.collect()], key=str) == sorted(
        expected, key=str
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
