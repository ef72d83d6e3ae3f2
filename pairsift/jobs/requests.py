"""Batch processing of selection requests against a single corpus.

A request has ``request_id``, ``test_set``, ``lang_from``, ``lang_to`` and ``num_selected``.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
    trim,
    when,
)

from pairsift.filesystem import Location
from pairsift.operators.candidates import find_candidates
from pairsift.operators.corpus import swap_sides
from pairsift.operators.features import seed_features
from pairsift.operators.matching import FeatureSet
from pairsift.operators.scoring import join_pair_texts
from pairsift.operators.selection import Setting, sweep
from pairsift.plans.joins import lookup, union_all
from pairsift.plans.scratch import scratch_scope
from pairsift.plans.staging import Staged, fingerprint, literal_table, stage
from pairsift.sources.text import overwrite_writer, write_lines
from pairsift.sources.training_files import format_selection, training_path
from pairsift.sources.versions import VersionedTables

_SETTINGS = ("test_set", "lang_from", "lang_to", "num_selected", "status")
_SERVED = "served"
_SERVED_SCHEMA = "request_id: long, origin: string"
_RESULTS = "results"
_RESULT_SCHEMA = (
    "request_id: long, status: string, pair_id: long, src: string, trg: string, score: double, "
    "rank: long"
)


def validate_requests(
    requests: DataFrame, test_lines: DataFrame, languages: tuple[str, str]
) -> DataFrame:
    """Trim the language columns and add ``status``: ``ok`` or the first validation error."""
    line_counts = test_lines.groupBy("test_set").agg(count("*").alias("n_test_lines"))
    language_pair = sort_array(array("lang_from", "lang_to"))
    status = (
        when(~language_pair.eqNullSafe(lit(sorted(languages))), "bad_language")
        .when(expr("num_selected IS NULL OR num_selected < 0"), "bad_size")
        .when(col("n_test_lines").isNull(), "unknown_test_set")
        .otherwise("ok")
    )
    return (
        requests.withColumns(
            {column: trim(column) for column in ("lang_from", "lang_to")}
        )
        .join(line_counts, "test_set", "left")
        .select(*requests.columns, status.alias("status"))
    )


@dataclass(frozen=True)
class RequestRunner:
    """Runs selection requests against `corpus` in either translation direction.

    `languages` gives the languages of the corpus's ``src`` and ``trg`` columns. `test_lines`
    holds each ``test_set`` in the same languages, as ``text`` and ``ref_text``.
    """

    corpus: DataFrame
    test_lines: DataFrame
    languages: tuple[str, str]

    def run(self, requests: DataFrame, out: str, batch_size: int = 1000) -> DataFrame:
        """Process requests that have no result in `out` yet, and return results for all requests.

        Each valid request is written to ``<out>/training/request_id=<id>``. A request that is
        invalid or selects nothing has one result row with null pair columns. Requests in a batch
        share corpus scans and are committed together, so an interruption loses at most one batch.
        A request is reprocessed if its settings, the corpus or the test lines have changed.
        """
        spark = requests.sparkSession
        store = VersionedTables(spark, f"{out}/ledger")
        fingerprints = (
            fingerprint(self.corpus.select("pair_id", "src", "trg")),
            fingerprint(self.test_lines.select("test_set", "text", "ref_text")),
        )
        signature = concat_ws(" ", to_json(struct(*_SETTINGS)), *map(lit, fingerprints))
        validated = validate_requests(requests, self.test_lines, self.languages)
        validated = validated.withColumn("origin", signature)
        while True:
            pending = validated
            if _SERVED in store:
                pending = validated.join(
                    store.read(_SERVED), ["request_id", "origin"], "left_anti"
                )
            batch = pending.orderBy("request_id").limit(batch_size).collect()
            if batch or _SERVED not in store:
                with scratch_scope(spark):
                    store.merge(
                        _RESULTS, self._serve(batch, out).drop("rank"), ["request_id"]
                    )
                served = literal_table(
                    spark, [r.asDict() for r in batch], _SERVED_SCHEMA
                )
                store.merge(_SERVED, served.rows, ["request_id"])
                store.commit()
            if len(batch) < batch_size:
                return store.read(_RESULTS).join(requests, "request_id", "left_semi")

    def _serve(self, batch: Sequence[Row], out: str) -> DataFrame:
        spark = self.corpus.sparkSession
        results = [literal_table(spark, [], _RESULT_SCHEMA).rows]
        valid = [request for request in batch if request.status == "ok"]
        for lang_from in sorted({request.lang_from for request in valid}):
            results.append(
                self._select([r for r in valid if r.lang_from == lang_from], lang_from)
            )
        selected = stage(union_all(results), filled=collect_set("request_id"))
        write_lines(
            selected,
            format_selection(),
            training_path(out),
            ["request_id"],
            whole=False,
        )

        non_empty_ids = set(selected.facts["filled"])
        empty_requests = [
            request for request in batch if request.request_id not in non_empty_ids
        ]
        for request in empty_requests:
            folder = (
                Location(spark, training_path(out)) / f"request_id={request.request_id}"
            )
            # Overwrite stale output from an earlier run of this request with an empty file.
            if folder.exists():
                overwrite_writer(
                    selected.rows.select("src").limit(0), folder.path
                ).text(folder.path)
            elif request.status == "ok":
                (folder / "part-00000.txt").write_text("")
        status_rows = [
            {"request_id": r.request_id, "status": r.status} for r in empty_requests
        ]
        return selected.rows.unionByName(
            literal_table(spark, status_rows, _RESULT_SCHEMA).rows
        )

    def _select(self, requests: Sequence[Row], lang_from: str) -> DataFrame:
        """Process valid requests for one direction, ranking each test set's matches only once."""
        corpus, seed = self.corpus, self.test_lines
        if lang_from != self.languages[0]:
            corpus = swap_sides(corpus)
            seed = seed.withColumn("text", col("ref_text"))
        request_table = self._request_table(requests)
        settings = defaultdict(list)
        for test_set, n in sorted({(r.test_set, r.num_selected) for r in requests}):
            settings[test_set].append(Setting(n))

        features = seed_features(seed.where(col("test_set").isin(list(settings))))
        candidates = find_candidates(corpus, FeatureSet.of(features, by=["test_set"]))
        pairs = join_pair_texts(sweep(candidates, settings), corpus)
        pairs = pairs.withColumnRenamed("budget", "num_selected")
        results = lookup(pairs, request_table, ["test_set", "num_selected"])
        return results.select(
            "request_id", "status", "pair_id", "src", "trg", "score", "rank"
        )

    def _request_table(self, requests: Sequence[Row]) -> Staged:
        schema = (
            "request_id: long, status: string, test_set: string, num_selected: long"
        )
        return literal_table(
            self.corpus.sparkSession, [r.asDict() for r in requests], schema
        )
