"""Shuffle large numbers of small records as compressed blocks.

Deduplication shuffles one record per word in the corpus. As Spark rows, these would be several
times the size of the corpus. A shuffle block is a single row that stores one batch's records for
one shard in a columnar layout.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from pairsift.llm.workers import iter_rows, ship_package
from pairsift.plans.limits import rows_per_task

FAN_OUT_CONF = "spark.pairsift.parcelFanOut"

_BLOCK_SCHEMA = "shard int, kind string, content binary"
_ARROW_TYPE = pa.struct(
    [("shard", pa.int32()), ("kind", pa.string()), ("content", pa.binary())]
)
_BYTES_PER_ROW = 24
_TASKS_PER_PARTITION = 4


class ShuffleBlock(NamedTuple):
    shard: int
    kind: str
    content: bytes


def compress_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress records by byte plane, so the high bytes of small integers compress well."""
    planes = np.ascontiguousarray(
        records.view(np.uint8).reshape(-1, records.itemsize).T
    )
    stream = (compressor or zstandard.ZstdCompressor(level=1)).compressobj(planes.size)
    chunks = []
    for field_type, offset in records.dtype.fields.values():
        chunks.append(
            stream.compress(planes[offset : offset + field_type.itemsize].tobytes())
        )
        chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def decompress_records(parcels: Iterable[ShuffleBlock], dtype: np.dtype) -> np.ndarray:
    """Decompress the blocks and concatenate their records in order."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [np.frombuffer(decompress(block.content), np.uint8) for block in parcels]
    rows = np.empty((sum(map(len, planes)) // dtype.itemsize, dtype.itemsize), np.uint8)
    if planes:
        np.concatenate(
            [part.reshape(dtype.itemsize, -1).T for part in planes], out=rows
        )
    return rows.reshape(-1).view(dtype)


@dataclass(frozen=True)
class Route:
    """Hash-partitions records of one kind into shards that each fit in a task's memory.

    Callers must pre-aggregate hot keys to a few records, since all records with the same
    `address` go to one shard. With very many shards, a batch would have too few records per
    shard, so the shuffle runs in multiple steps that each narrow down the target shard.
    """

    kind: str
    dtype: np.dtype
    address: Callable[[np.ndarray], np.ndarray]
    fan_out: int
    n_steps: int

    @staticmethod
    def sized(
        spark: SparkSession,
        kind: str,
        dtype: np.dtype,
        hash_fn: Callable[[np.ndarray], np.ndarray],
        n_records: int,
    ) -> "Route":
        """Create a route sized for about `n_records` records. `hash_fn` must hash uniformly."""
        required_shards = (
            n_records * dtype.itemsize / (rows_per_task(spark) * _BYTES_PER_ROW)
        )
        n_shards = max(required_shards, 2 * spark.sparkContext.defaultParallelism)
        n_steps = math.ceil(
            math.log(n_shards, int(spark.conf.get(FAN_OUT_CONF, "1024")))
        )
        return Route(
            kind, dtype, hash_fn, math.ceil(n_shards ** (1 / n_steps)), n_steps
        )

    def send(
        self, records: np.ndarray, source_id: int, step: int = 1
    ) -> list[ShuffleBlock]:
        """Split records into blocks for `step`. `source_id` is the source partition or shard ID."""
        stride = self.fan_out ** (self.n_steps - step)
        shards = (self.address(records) % self.fan_out**self.n_steps).astype(np.int64)
        dests = shards - shards % stride + source_id % stride
        order = np.argsort(
            dests.astype(np.min_scalar_type(dests.max(initial=0))), kind="stable"
        )
        dests, records = dests[order], records.take(order)
        starts = np.flatnonzero(np.diff(dests, prepend=-1))
        parts = np.split(records, starts)[1:]
        compressor = zstandard.ZstdCompressor(level=1)
        return [
            ShuffleBlock(dest, self.kind, compress_records(part, compressor))
            for dest, part in zip(dests[starts].tolist(), parts, strict=True)
        ]

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Run the remaining shuffle steps so that every block is assigned to its final shard."""
        for step in range(2, self.n_steps + 1):
            parcels = self.reduce(
                parcels, lambda rows, shard, n=step: self.send(rows, shard, n)
            )
        return parcels

    def reduce(
        self, parcels: DataFrame, func: Callable[[np.ndarray, int], list[ShuffleBlock]]
    ) -> DataFrame:
        """Replace each shard's records with the blocks `func` returns. Other kinds pass through."""

        def reduce_shard(shard: int, blocks: list[ShuffleBlock]) -> list[ShuffleBlock]:
            records = decompress_records(filter_by_kind(blocks, self.kind), self.dtype)
            return [block for block in blocks if block.kind != self.kind] + func(
                records, shard
            )

        return self.map_shards(parcels, reduce_shard)

    def map_shards(
        self,
        parcels: DataFrame,
        func: Callable[[int, list[ShuffleBlock]], list[ShuffleBlock]],
    ) -> DataFrame:
        """Apply `func` to each shard's ID and blocks, and return the resulting blocks."""

        def process_shard(table: pa.Table) -> pa.Table:
            blocks = blocks_from_arrow(table)
            return pa.Table.from_batches(
                [_to_record_batch(func(blocks[0].shard, blocks))]
            )

        return self.by_shard(parcels).applyInArrow(process_shard, _BLOCK_SCHEMA)

    def by_shard(self, parcels: DataFrame) -> GroupedData:
        """Group by shard, assigning shards to tasks round-robin for less skew than hashing."""
        n_partitions = int(
            parcels.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_tasks = min(self.fan_out**self.n_steps, _TASKS_PER_PARTITION * n_partitions)
        return parcels.repartitionById(n_tasks, "shard").groupBy("shard")


def filter_by_kind(parcels: Iterable[ShuffleBlock], kind: str) -> list[ShuffleBlock]:
    return [block for block in parcels if block.kind == kind]


def blocks_from_arrow(table: pa.Table) -> list[ShuffleBlock]:
    return [ShuffleBlock(**row) for row in table.to_pylist()]


def map_texts_to_blocks(
    texts: DataFrame,
    func: Callable[[Iterator[tuple], int], Iterator[list[ShuffleBlock]]],
) -> DataFrame:
    """Apply `func` to each partition's rows and ID, and return the resulting blocks.

    Rows are sorted by key within each partition so that a retried task emits identical blocks.
    """
    ship_package(texts.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(
            _to_record_batch, func(iter_rows(batches), TaskContext.get().partitionId())
        )

    return texts.sortWithinPartitions("doc", "variant").mapInArrow(
        process_partition, _BLOCK_SCHEMA
    )


def _to_record_batch(parcels: Sequence[ShuffleBlock]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(parcels, _ARROW_TYPE))
