"""Persistent suffix array levels for incremental indexing across Spark applications."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pairsift.llm.documents import KeyedDocuments
from pairsift.llm.parcels import Route
from pairsift.llm.suffix_dedup import Level, SuffixIndex, remove_matches
from pairsift.sources.versions import VersionedTables


class StoredSuffixIndex(SuffixIndex):
    """A suffix index persisted at `path` and created by the first call to :meth:`append`.

    Concurrent writers are not supported. `expected_bytes` is the expected final size of the corpus.
    It determines the shard layout of a new index, which then stays fixed regardless of the cluster
    that opens it.
    """

    def __init__(
        self, spark: SparkSession, path: str, expected_bytes: int, min_bytes: int = 100
    ):
        if min_bytes < 1:
            raise ValueError("min_bytes must be positive")
        super().__init__(spark, min_bytes, expected_bytes)
        self._expected_bytes = expected_bytes
        self._tables = VersionedTables(spark, path)
        if metadata := self._tables.notes:
            if metadata["min_bytes"] != min_bytes:
                raise ValueError(
                    f"{path} indexes strings of {metadata['min_bytes']} bytes"
                )
            self._suffixes = replace(self._suffixes, **metadata["suffix_shards"])
            self._ranges = replace(self._ranges, **metadata["range_shards"])
            self._read_levels()

    def append(self, docs: DataFrame) -> None:
        """Index a batch of documents and commit the new level along with any compacted levels.

        A failed job leaves the index unchanged. Appending the same batch twice does not affect
        results, so the job is safe to retry. An empty batch adds an empty level.
        """
        self.add(self._keyed(docs).texts())
        for i, level in enumerate(self.levels):
            if level.scratch:
                self._tables.replace(f"level{i}", level.rows)
        self._tables.commit(
            min_bytes=self.min_bytes,
            suffix_shards=_shard_layout(self._suffixes),
            range_shards=_shard_layout(self._ranges),
            level_batches=[level.n_batches for level in self.levels],
        )
        self.free()
        self._read_levels()

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs` as :func:`~pairsift.llm.suffix_dedup.remove_repeated_strings` does.

        `docs` must be the full set of documents appended so far, because the index does not store
        complete texts.
        """
        if not self.levels:
            raise FileNotFoundError(f"{self._tables.root.path} holds no index")
        return remove_matches(self._keyed(docs), self.matches(), self.min_bytes)

    def _keyed(self, docs: DataFrame) -> KeyedDocuments:
        """Key documents by id and text, since a later batch may reuse an id for different text."""
        return KeyedDocuments(docs, self._expected_bytes, has_rival_texts=True)

    def _read_levels(self) -> None:
        sizes = enumerate(self._tables.notes["level_batches"])
        self.levels = [Level(size, self._tables.read(f"level{i}")) for i, size in sizes]


def _shard_layout(route: Route) -> dict[str, int]:
    return {"fan_out": route.fan_out, "n_steps": route.n_steps}
