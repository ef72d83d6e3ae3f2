"""Text column normalization and join keys for documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    expr,
    lit,
    make_valid_utf8,
    xxhash64,
)

_MAX_DOC_ID = 2**63 - 1


def text_of(docs: DataFrame) -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(docs["text"].cast("string"), lit(""))).alias("text")


def text_as_binary(docs: DataFrame) -> Column:
    """Return ``text`` as binary, treating null as empty."""
    return coalesce(docs["text"].cast("string"), lit("")).cast("binary").alias("text")


@dataclass(frozen=True)
class KeyedDocuments:
    """Documents identified and ordered by the composite key ``(doc, variant)``.

    ``doc`` is the document id, with null mapped to the maximum value. ``variant`` is the text's
    xxhash64 if any id has conflicting texts, and otherwise a constant with no shuffle cost. Rows
    with the same id and text share a key and count as one document.
    """

    rows: DataFrame
    n_bytes: int
    has_rival_texts: bool

    @staticmethod
    def of(docs: DataFrame) -> "KeyedDocuments":
        """Compute total size and detect conflicting texts in one pass, without shuffling text."""
        texts = docs.select(_doc_key(docs), text_as_binary(docs))
        doc_stats = texts.groupBy("doc").agg(
            expr("sum(length(text)) AS size"),
            expr("min(xxhash64(text)) < max(xxhash64(text)) AS has_rivals"),
        )
        n_bytes, has_conflicts = doc_stats.agg(
            F.sum("size"), bool_or("has_rivals")
        ).first()
        return KeyedDocuments(docs, n_bytes or 0, bool(has_conflicts))

    def texts(self) -> DataFrame:
        """Return ``doc``, ``variant`` and binary ``text``."""
        return self.rows.select(
            _doc_key(self.rows), self._variant(), text_as_binary(self.rows)
        )

    def left_join(self, results: DataFrame) -> DataFrame:
        """Left join the documents to `results` on ``(doc, variant)``.

        Always uses a sort-merge join: results grow with the corpus and are many times larger than
        the file sizes Spark compares with the broadcast threshold.
        """
        join_condition = (_doc_key(self.rows) == results["doc"]) & (
            self._variant() == results["variant"]
        )
        return self.rows.join(results.hint("merge"), join_condition, "left")

    def _variant(self) -> Column:
        variant = (
            xxhash64(text_as_binary(self.rows)) if self.has_rival_texts else lit(0)
        )
        return variant.cast("long").alias("variant")


def _doc_key(docs: DataFrame) -> Column:
    return coalesce(docs["doc_id"].cast("long"), lit(_MAX_DOC_ID)).alias("doc")
