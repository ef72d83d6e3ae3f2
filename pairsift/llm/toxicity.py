"""Toxicity scoring based on passages whose tokens are associated with toxic documents.

Each token is weighted by its log-odds between toxic and harmless documents, under Dirichlet priors.
A scan finds the maximal-scoring segments, and an extreme-value distribution gives the surprisal of
each in a harmless text of that length. A short toxic passage is thus not diluted by a long
document, and a long document is not flagged for its length alone.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    desc,
    expr,
    row_number,
    xxhash64,
)

from pairsift.llm.documents import text_as_binary, text_of
from pairsift.llm.lexicon import (
    MIN_TERM_COUNT,
    MixturePrior,
    TermTree,
    Tokens,
    logistic,
    logit,
    extract_terms,
)
from pairsift.llm.segments import ChanceModel, Segment, best_scores, maximal_segments
from pairsift.llm.windows import is_group_start, window_hashes, word_hashes
from pairsift.llm.workers import apply_per_slice, apply_per_text, slice_by_bytes
from pairsift.plans.staging import stage_and_clean_shuffle

_SLICE_BYTES = 3 * 2**20
_N_FOLDS = 5
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_N_FOLDS) for label in ("harmless", "toxic")
]

# Two examples are near-duplicates if any MinHash function selects the same shingle in both.
_N_MIN_HASHES = 3
_SHINGLE_WORDS = 5

_OUTPUT_SCHEMA = "score double, passages array<struct<start: int, end: int, score: double, p_value: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters of the toxicity model.

    :param max_labelled: the maximum number of labelled documents to train on, sampled by id hash.
    :param max_terms: the maximum number of words and stems in the model, most frequent first.
    :param token_cost: subtracted from every weight, so that harmless text has a negative drift.
    :param significance: the maximum p-value at which a segment counts as a toxic passage.
    """

    max_labelled: int = 50_000
    max_terms: int = 250_000
    prior: MixturePrior = MixturePrior()
    token_cost: float = 0.3
    significance: float = 0.05


@dataclass(frozen=True)
class Curve:
    """A logistic curve above a `floor`, the fraction of toxic texts among those without evidence.

    Without the floor, a few wrong labels would flatten the curve and overweight weak evidence.
    """

    intercept: float = -np.inf
    slope: float = 0.0
    floor: float = 0.0

    @staticmethod
    def fit(surprisals: np.ndarray, is_toxic: np.ndarray) -> "Curve":
        """Fit the curve by Platt scaling.

        Before each Newton step, toxic labels are soft-assigned between the curve and the floor.
        Evidence that is negatively correlated with the labels gets zero weight.
        """
        if not is_toxic.any():
            return Curve()
        neg_target = 1 / ((~is_toxic).sum() + 2)
        pos_target = 1 - 1 / (is_toxic.sum() + 2)
        inputs = np.column_stack([np.ones(len(surprisals)), np.log1p(surprisals)])
        coefs, floor = np.zeros(2), 0.01
        for _ in range(200):
            predicted = logistic(inputs @ coefs)
            soft_labels = is_toxic * predicted / (floor + (1 - floor) * predicted)
            floor = ((is_toxic - soft_labels).sum() + 0.5) / (
                (1 - soft_labels).sum() + 1
            )
            residuals = neg_target + (pos_target - neg_target) * soft_labels - predicted
            hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 1e-3 * np.eye(
                2
            )
            coefs += 0.5 * np.linalg.solve(hessian, inputs.T @ residuals)
        if coefs[1] <= 0:
            return Curve(
                float(logit(np.where(is_toxic, pos_target, neg_target).mean()))
            )
        return Curve(*coefs.tolist(), float(floor))

    def probability(self, surprisal: float) -> float:
        raw_probability = logistic(self.intercept + self.slope * np.log1p(surprisal))
        return float(self.floor + (1 - self.floor) * raw_probability)


@dataclass(frozen=True)
class Calibration:
    """Converts a text's token weights into passages, their total surprisal and a probability."""

    chance: ChanceModel
    significance: float
    curve: Curve = Curve()

    def examine(self, weights: np.ndarray) -> tuple[float, list[Segment]]:
        """Return the total surprisal of the significant segments, and the segments themselves.

        If no segment is significant, the surprisal is that of the highest-scoring one.
        """
        length = len(weights)
        max_score = best_scores(weights).max()
        if max_score <= 0:
            return 0.0, []
        threshold = self.chance.threshold(length, self.significance)
        segments = (
            maximal_segments(weights, threshold) if max_score >= threshold else []
        )
        scores = [segment.score for segment in segments] or [max_score]
        return sum(self.chance.surprise(length, score) for score in scores), segments


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. `weights` has one entry for each term id in `terms`."""

    terms: TermTree
    weights: np.ndarray
    calibration: Calibration

    def assess(self, texts: Sequence[str]) -> Iterator[tuple[float, list[tuple]]]:
        """Yield each text's toxicity probability and toxic passages."""
        tokens = Tokens(texts)
        calibration = self.calibration
        weights_by_text = tokens.by_text(self.weights[self.terms.look_up(tokens)])
        for weights, spans in zip(
            weights_by_text, tokens.by_text(tokens.spans), strict=True
        ):
            surprisal, segments = calibration.examine(weights)
            passages = []
            for start, end, score in segments:
                p_value = np.exp(-calibration.chance.surprise(len(weights), score))
                passages.append((spans[start, 0], spans[end - 1, 1], score, p_value))
            yield calibration.curve.probability(surprisal), passages


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and the significant ``passages`` as spans of code points.

    A score depends only on the full text, so duplicate rows get the same score and ids may be null.
    Null and empty texts get the model's lowest score. An empty table returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    input_cols = [text_of(docs)]
    return apply_per_slice(
        docs,
        lambda texts: broadcast_model.value.assess(texts),
        input_cols,
        _OUTPUT_SCHEMA,
        n_bytes=_SLICE_BYTES,
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings | None = None
) -> ToxicityModel:
    """Fit a model on the documents for which `labels` has ``doc_id`` and ``toxic`` (0 or 1).

    Null ids and labels are ignored. Texts are deduplicated, and conflicting labels resolve to
    toxic. Near-duplicates with the same label are downsampled, so that a heavily duplicated toxic
    text does not inflate the weights of its neutral words. Without a toxic example, the model
    scores every text 0.
    """
    settings = settings or ToxicitySettings()
    labelled = stage_and_clean_shuffle(
        _sample_labelled(docs, labels, settings.max_labelled)
    )
    deduped = stage_and_clean_shuffle(
        _deduplicate_examples(labelled.rows, settings.max_labelled)
    )
    examples = labelled.rows.join(
        broadcast(deduped.rows), "text_hash", "semi"
    ).selectExpr("text", "toxic", f"pmod(text_hash, {_N_FOLDS}) AS fold")
    terms, counts_by_fold = _term_counts(examples, settings.max_terms)

    def compute_weights(counts: np.ndarray) -> np.ndarray:
        return settings.prior.log_odds(terms, counts) - settings.token_cost

    totals = counts_by_fold.sum(axis=0)
    out_of_fold_weights = [
        compute_weights(totals - fold_counts) for fold_counts in counts_by_fold
    ]
    calibration = _calibrate(
        examples, terms, out_of_fold_weights, settings.significance
    )
    deduped.free()
    labelled.free()
    return ToxicityModel(terms, compute_weights(totals), calibration)


def _sample_labelled(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return each distinct sampled ``text`` with ``toxic``, ``text_hash`` and ``min_hashes``."""
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    labelled = docs.select("doc_id", text_of(docs)).join(broadcast(sample), "doc_id")
    texts = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    return apply_per_text(
        texts, _min_hashes, [text_as_binary(texts)], "min_hashes array<long>"
    )


def _min_hashes(text: bytes) -> tuple[list[int]]:
    words = word_hashes(text)
    if not len(words):
        return ([0] * _N_MIN_HASHES,)
    width = min(_SHINGLE_WORDS, len(words))
    shingles = (
        window_hashes(words + np.uint64(seed), width) for seed in range(_N_MIN_HASHES)
    )
    return ([int(hashes.view(np.int64).min()) for hashes in shingles],)


def _deduplicate_examples(labelled: DataFrame, max_labelled: int) -> DataFrame:
    """Return the ``text_hash`` of up to `max_labelled` examples, dropping most near-duplicates."""
    df = labelled.drop("text").orderBy("text_hash").limit(max_labelled)
    for seed in range(_N_MIN_HASHES):
        bucket_window = Window.partitionBy("toxic", col("min_hashes")[seed]).orderBy(
            "text_hash"
        )
        df = df.withColumn("place", row_number().over(bucket_window)).where("place = 1")
    return df.select("text_hash")


def _term_counts(examples: DataFrame, max_terms: int) -> tuple[TermTree, np.ndarray]:
    """Return the most frequent terms and their counts, indexed by fold, term and label.

    A word counts once per example that contains it, and a stem once for each such word.
    """
    table = (
        examples.mapInArrow(
            _count_terms, f"term string, {' int, '.join(_COUNT_COLUMNS)} int"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn("total", expr(" + ".join(_COUNT_COLUMNS)))
        .where(col("total") >= MIN_TERM_COUNT)
        .orderBy(desc("total"), "term")
        .limit(max_terms)
        .drop("total")
        .toArrow()
    )
    counts = np.array([table[name].to_numpy() for name in _COUNT_COLUMNS])
    counts_by_fold = counts.reshape(_N_FOLDS, 2, len(table)).transpose(0, 2, 1)
    return TermTree(table["term"].combine_chunks().cast(pa.string())), counts_by_fold


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], _SLICE_BYTES)
    ):
        tokens = Tokens(chunk["text"].to_pylist())
        pair_keys = np.sort(
            tokens.word_of.astype(np.int64) * len(chunk) + tokens.text_of
        )
        word_ids, text_ids = np.divmod(pair_keys[is_group_start(pair_keys)], len(chunk))
        col_indexes = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy(
            zero_copy_only=False
        )
        word_counts = np.zeros((len(_COUNT_COLUMNS), len(tokens.words)))
        np.add.at(word_counts, (col_indexes[text_ids], word_ids), 1.0)

        terms, term_word_ids = extract_terms(tokens.words)
        terms = terms.dictionary_encode()
        sums = (
            np.bincount(terms.indices, counts[term_word_ids]).astype(np.int32)
            for counts in word_counts
        )
        yield pa.record_batch([terms.dictionary, *sums], ["term", *_COUNT_COLUMNS])


def _calibrate(
    examples: DataFrame,
    terms: TermTree,
    out_of_fold_weights: list[np.ndarray],
    significance: float,
) -> Calibration:
    """Fit the null model and the curve, scoring each fold with weights from the other folds."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(
        (terms, out_of_fold_weights)
    )

    def collect_stats(
        df: DataFrame, stat_func: Callable[[np.ndarray], tuple], schema_ddl: str
    ) -> pa.Table:
        def score_batch(texts: list[str], folds: list[int]) -> Iterator[tuple]:
            tokens, (tree, weights) = Tokens(texts), broadcast_model.value
            for fold, term_ids in zip(
                folds, tokens.by_text(tree.look_up(tokens)), strict=True
            ):
                yield stat_func(weights[fold][term_ids])

        input_cols = [df.text, df.fold]
        stats_df = apply_per_slice(
            df, score_batch, input_cols, schema_ddl, n_bytes=_SLICE_BYTES
        )
        return stats_df.drop("text", "fold").toArrow()

    harmless = collect_stats(
        examples.where("NOT toxic"),
        lambda weights: (best_scores(weights).max(), len(weights)),
        "peak double, length long",
    )
    null_model = ChanceModel.fit(
        harmless["peak"].to_numpy(), harmless["length"].to_numpy()
    )
    base_calibration = Calibration(null_model, significance)
    scored = collect_stats(
        examples,
        lambda weights: base_calibration.examine(weights)[:1],
        "surprise double",
    )
    broadcast_model.destroy()
    curve = Curve.fit(scored["surprise"].to_numpy(), scored["toxic"].to_numpy())
    return replace(base_calibration, curve=curve)
