"""Near-duplicate detection using SimHash and a range join on per-segment bit counts.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. Points within the maximum distance share a midpoint
grid cell, so an equi-join on the cell yields candidate pairs. Candidates are then verified by exact
Hamming distance.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from pairsift.llm.components import connected_components
from pairsift.llm.documents import text_as_binary
from pairsift.llm.workers import apply_per_text
from pairsift.plans.joins import lookup
from pairsift.plans.staging import stage

_SEED = 42
_SHINGLES_PER_VOTE = 2**16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. A text shorter than `shingle_words` forms a
    single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(_SEED),
    )
    digests = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(digests), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(digests[start : start + _SHINGLES_PER_VOTE]).reshape(
            -1, 64
        )
        votes += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * votes > len(digests)).tobytes(), "little", signed=True
    )


@dataclass(frozen=True)
class CountGrid:
    """Grid of per-segment popcounts, packed into a long with each count in its segment's bits.

    Narrower segments give more dimensions and therefore sparser cells. Two unrelated fingerprints
    collide with a probability of about 5e-11 for 2-bit segments and about 1e-6 for 4-bit segments.
    """

    segment_bits: int = 2

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16, 32):
            raise ValueError("segments must have 2, 4, 8, 16 or 32 bits")

    def point(self, bits: Column) -> Column:
        """Compute the packed popcounts of all segments using bit-parallel addition."""
        low_bit_mask = sum(1 << shift for shift in self._shifts)
        bit_planes = (
            shiftrightunsigned(bits, shift) for shift in range(self.segment_bits)
        )
        return reduce(
            _add_unsigned, (plane.bitwiseAND(low_bit_mask) for plane in bit_planes)
        )

    def distance(self, first: str, second: str) -> Column:
        """Return the Manhattan distance between two point columns.

        Uses ``aggregate`` because an unrolled sum would make the generated join code too large for
        the JVM to compile.
        """
        diff = f"abs({self._at(first, 'shift')} - {self._at(second, 'shift')})"
        return expr(
            f"aggregate(array{tuple(self._shifts)}, 0L, (total, shift) -> total + {diff})"
        )

    def cells_around(self, points: DataFrame, radius: int) -> DataFrame:
        """Explode each row into every ``cell`` within `radius` ``steps`` of its ``point``."""
        cells = points.selectExpr("*", "point AS cell", "0 AS steps")
        offsets = ", ".join(f"({s}, {sign})" for s in self._shifts for sign in (-1, 1))
        for step in range(radius):
            coord = self._at("cell", "shift")
            cells = (
                cells.selectExpr(
                    "*", f"inline(array((0, 0), {offsets})) AS (shift, sign)"
                )
                .where(f"{coord} + sign BETWEEN 0 AND {self.segment_bits}")
                .where(f"sign = 0 OR steps = {step}")
                .selectExpr(
                    *points.columns,
                    f"cell ^ shiftleft({coord} ^ ({coord} + sign), shift) AS cell",
                    "steps + abs(sign) AS steps",
                )
            )
        return cells

    @property
    def _shifts(self) -> range:
        return range(0, 64, self.segment_bits)

    def _at(self, point: str, shift: int | str) -> str:
        return f"(shiftrightunsigned({point}, {shift}) & {2**self.segment_bits - 1})"


def _add_unsigned(first: Column, second: Column) -> Column:
    """Add two longs without an overflow error when the sum carries into the sign bit."""
    sign_bit = lit(-(2**63))
    return (first.bitwiseXOR(sign_bit) + second).bitwiseXOR(sign_bit)


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int = 2, grid: CountGrid | None = None
) -> DataFrame:
    """Find pairs of distinct ``fingerprint`` values within Hamming distance `max_distance`.

    Returns columns ``high`` and ``low``. A pair is emitted once per midpoint cell, so at most twice
    for distances up to two.
    """
    grid = grid or CountGrid()
    points = fingerprints.select(
        "fingerprint", grid.point(col("fingerprint")).alias("point")
    )

    def build_join_side(name: str, radius: int) -> DataFrame:
        cells = grid.cells_around(points, radius).select("cell", "fingerprint", "steps")
        return cells.toDF("cell", name, f"{name}_steps")

    # Most joined rows are self-matches. CASE makes Spark skip them before computing the distance.
    is_midpoint = when(
        expr("high > low AND high_steps - low_steps IN (0, 1)"),
        grid.distance("high_point", "low_point") == expr("high_steps + low_steps"),
    )
    # Force a sort-merge join: Spark would decide whether to broadcast from the pre-explode size.
    return (
        build_join_side("high", (max_distance + 1) // 2)
        .join(build_join_side("low", max_distance // 2).hint("merge"), "cell")
        .withColumns(
            {f"{name}_point": grid.point(col(name)) for name in ("high", "low")}
        )
        .where(is_midpoint & (expr("bit_count(high ^ low)") <= max_distance))
        .select("high", "low")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    grid: CountGrid | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of `docs`.

    Fingerprints within `max_distance` bits are connected, and ``component_id`` is the smallest id
    in the connected component. ``root`` (the component's smallest fingerprint) and ``text_hash``
    identify components and rows when ids are null or not unique.

    Exact duplicates share a fingerprint and are never paired with each other. Null and empty texts
    have fingerprint zero and are grouped like any other text. Long texts are not truncated.
    Duplicate rows and ids are preserved. Null ids are ignored when choosing ``component_id``, which
    is null only if every id in the component is null. Other columns are ignored. Empty input
    returns no rows.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    texts = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_as_binary(docs)
    )
    hashed = apply_per_text(
        texts,
        lambda text: (fingerprint(text, shingle_words),),
        [texts.text],
        "fingerprint long",
    )
    members = stage(
        hashed.select("doc_id", "fingerprint", xxhash64("text").alias("text_hash"))
    )
    nodes = stage(
        members.rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_members")
        )
    )
    roots = connected_components(find_near_pairs(nodes.rows, max_distance, grid))
    groups = stage(
        _find_duplicate_groups(nodes.rows, roots.toDF("fingerprint", "root"))
    )
    nodes.free()
    return lookup(members.rows, groups, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("root", "fingerprint").alias("root"),
        "text_hash",
    )


def _find_duplicate_groups(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``fingerprint``, ``root`` and ``component_id`` for groups with more than one row."""
    with_roots = nodes.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    group_stats = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("n_members").alias("n_members")
    )
    groups = stage(group_stats.where("n_members > 1").drop("n_members"))
    return lookup(with_roots.select("fingerprint", "root"), groups, ["root"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group, choosing the smallest id."""
    # Non-null keys let the deduplication and the join share a single shuffle.
    id_cols = [
        expr("doc_id IS NULL AS lacks_id"),
        expr("coalesce(bigint(doc_id), 0) AS id"),
    ]
    keys = ["lacks_id", "id", "text_hash"]
    members = group_near_duplicates(docs, shingle_words, max_distance).select(
        "*", *id_cols
    )
    min_keys = (
        members.groupBy("root")
        .agg(F.min(struct(*keys)).alias("first"))
        .select("first.*")
    )
    text_hash = xxhash64(text_as_binary(docs)).alias("text_hash")
    deduplicated = docs.select(
        *id_cols, text_hash, struct("*").alias("row")
    ).dropDuplicates(keys)
    return deduplicated.join(min_keys, keys, "semi").select("row.*")
