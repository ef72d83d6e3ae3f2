"""Match features against texts.

A phrase matches a text if its words occur as consecutive tokens. Matching is an equi-join between
the texts' n-grams and the phrases, so its cost scales with the number of tokens and hits rather
than texts times features.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    count_distinct,
    element_at,
    explode,
    explode_outer,
    expr,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from pairsift.functions.columns import ColumnOrName, nested_literal
from pairsift.functions.phrases import pad_with_spaces
from pairsift.functions.tokens import whitespace_tokens
from pairsift.operators.corpus import PAIR_KEY, SIDES
from pairsift.operators.features import FEATURE, as_features, distinct_features
from pairsift.operators.ngrams import explode_token_positions
from pairsift.plans.joins import drop_sure_misses, lookup, union_all
from pairsift.plans.limits import broadcast_bytes
from pairsift.plans.staging import (
    Staged,
    weight_threshold,
    repartition_texts,
    evaluate_once,
    stage,
    estimate_text_tasks,
)

# N-grams up to this length are generated at every token; longer ones only where a prefix matches.
_SHORT_PHRASE = 3

# Maximum number of entries in the prefix table for long phrases.
_MAX_OPENINGS = 2_000_000

# A source phrase with more translations than this is treated as skewed and not scanned linearly.
MAX_LISTED_TARGETS = 256

# A target text with more tokens than this nearly saturates its Bloom filter, so it is also indexed.
_LONG_TEXT = 24
_TOKENS_PER_BUCKET = 16

# Sample size for detecting frequent phrases. Affects only the query plan, not the result.
_SAMPLED_TEXTS = 300_000
_MIN_SAMPLED_SHARE = 0.001
_MAX_SAMPLED_SHARE = 0.1

_RUN = "concat_ws(' ', slice(_tokens, start + 1, _length))"
_PHRASE_HASH = "xxhash64(split(src_phrase, ' '))"


@dataclass(frozen=True)
class FeatureSet:
    """Distinct features, each with a ``feature_id`` used as a surrogate key in shuffles.

    The `by` columns divide the features into independent sets, such as one per test set, which
    are all searched in the same pass over a corpus.
    """

    table: Staged
    by: tuple[str, ...]

    @classmethod
    def of(cls, features: DataFrame, by: Sequence[str] = ()) -> "FeatureSet":
        ids = monotonically_increasing_id()
        return cls.of_numbered(
            distinct_features(features, by).withColumn("feature_id", ids), by
        )

    @classmethod
    def of_numbered(
        cls, features_with_ids: DataFrame, by: Sequence[str] = ()
    ) -> "FeatureSet":
        """Build a set from features that are already deduplicated and have a ``feature_id``."""
        table = stage(
            features_with_ids,
            lengths=expr("collect_set(size(split(src_phrase, ' ')))"),
            n_bilingual=expr("count_if(trg_phrase <> '')"),
        )
        return cls(table, tuple(by))

    @property
    def rows(self) -> DataFrame:
        return self.table.rows

    def describe(self, rows: DataFrame) -> DataFrame:
        """Join the source and target phrases to `rows` on ``feature_id``."""
        return lookup(rows, self.table.select("feature_id", *FEATURE), ["feature_id"])


def tokenise(corpus: DataFrame, key: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Add ``src_tokens`` and ``trg_tokens``. A side is tokenised only if it is used downstream."""
    tokens = {f"{side}_tokens": whitespace_tokens(side) for side in SIDES}
    return repartition_texts(corpus, *key).withColumns(tokens)


def occurrences(
    texts: DataFrame,
    features: FeatureSet,
    key: Sequence[str] = PAIR_KEY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per occurrence of a matching feature's source phrase.

    :param texts: pairs with ``src_tokens`` and ``trg_tokens``.
    :return: `key`, `keep`, the token index ``start`` and the feature columns.
    """
    columns = [*key, *keep, "start", "feature_id", *features.by, *FEATURE]
    texts = texts.select(*key, *keep, "src_tokens", "trg_tokens")
    regular, skewed = _split_skewed_features(features.table)
    if skewed is None or skewed.is_small:
        return _match_by_target_scan(texts, regular, key, skewed).select(*columns)
    matches = _match_by_target_scan(texts, regular, key).select(*columns)
    return union_all(
        [matches, _match_from_both_sides(texts, skewed, key).select(*columns)]
    )


def hit_details(
    texts: DataFrame,
    features: FeatureSet,
    key: Sequence[str] = PAIR_KEY,
    keep: Sequence[str] = (),
    with_phrases: bool = False,
) -> DataFrame:
    """Return ``first_start`` and ``n_occurrences`` per ``feature_id`` and matching pair.

    :param with_phrases: include the source and target phrases to avoid joining them back later.
    """
    return (
        occurrences(texts, features, key, keep)
        .groupBy(
            *key, "feature_id", *features.by, *keep, *(FEATURE if with_phrases else ())
        )
        .agg(
            F.min("start").alias("first_start"), expr("int(count(1)) AS n_occurrences")
        )
    )


def match_phrase_pairs(
    corpus: DataFrame, features: DataFrame, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return one row per feature and pair containing its source and, if set, target phrase."""
    hits = hit_details(
        tokenise(corpus, key), FeatureSet.of(features), key, with_phrases=True
    )
    return hits.select(*FEATURE, *key)


def match_phrases(
    corpus: DataFrame, features: DataFrame, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return one row per source-only feature and pair whose source text contains it."""
    return match_phrase_pairs(corpus, features.where("trg_phrase = ''"), key).drop(
        "trg_phrase"
    )


def feature_hits(
    corpus: DataFrame, features: DataFrame, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Count the matching pairs (``n_hits``) of each distinct feature, including zero counts."""
    feature_set = FeatureSet.of(features)
    return count_hits(hit_details(tokenise(corpus, key), feature_set, key), feature_set)


def count_hits(hits: DataFrame, features: FeatureSet) -> DataFrame:
    """Return each feature with ``n_hits``, the number of `hits` rows for its ``feature_id``."""
    feature_counts = features.rows.join(
        hits.groupBy("feature_id").count(), "feature_id", "left"
    )
    return feature_counts.select(*FEATURE, coalesce("count", lit(0)).alias("n_hits"))


def features_in_seed(
    features: DataFrame,
    seed: DataFrame,
    by: Sequence[str] = (),
    key: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Return features whose source phrase occurs in the seed, with a line count (``n_lines``)."""
    sources = FeatureSet.of(as_features(features, "src_phrase"))
    lines = seed.select(*key, *by, expr("text AS src"), expr("'' AS trg"))
    counts = (
        hit_details(tokenise(lines, key), sources, key, keep=by)
        .groupBy("feature_id", *by)
        .agg(count("*").alias("n_lines"))
    )
    matched_phrases = stage(
        sources.describe(counts).select(*by, "src_phrase", "n_lines")
    )
    matched_features = lookup(
        distinct_features(features), matched_phrases, ["src_phrase"]
    )
    return matched_features.select(*by, *FEATURE, "n_lines")


def _split_skewed_features(features: Staged) -> tuple[Staged, Staged | None]:
    """Split off any features whose source phrase has over ``MAX_LISTED_TARGETS`` translations."""
    if features.facts["n_bilingual"] <= MAX_LISTED_TARGETS:
        return features, None
    target_counts = distinct_features(features.rows).groupBy("src_phrase").count()
    skewed_sources = stage(target_counts.where(col("count") > MAX_LISTED_TARGETS))
    if not skewed_sources.n_rows:
        return features, None
    flagged = lookup(features.rows, skewed_sources, ["src_phrase"], "left")
    is_skewed = col("count").isNotNull() & (col("trg_phrase") != "")
    regular, skewed = (
        flagged.where(cond).drop("count") for cond in (~is_skewed, is_skewed)
    )
    return features.derived(regular), stage(skewed)


def _match_by_target_scan(
    texts: DataFrame, features: Staged, key: Sequence[str], skewed: Staged | None = None
) -> DataFrame:
    """Join on the source phrase, then search the target text for each of its translations.

    A word-level Bloom filter rejects most translations before any string comparison. Long texts
    saturate the filter, so they use an n-gram index instead. Translations of a `skewed` source
    are keyed by their longest word and looked up by the words of the target text.
    """
    if not features.facts["n_bilingual"]:
        return _join_source_phrases(texts, features, key)
    wide = {
        "_target": pad_with_spaces(array_join("trg_tokens", " ")),
        "_held": _word_bloom_filter("trg_tokens"),
    }
    wide["_index"] = when(
        size("trg_tokens") > _LONG_TEXT, _build_ngram_index("trg_tokens")
    )
    sources = _collect_targets(features.rows, "src_phrase")
    if skewed:
        wide["_words"] = array_distinct("trg_tokens")
        skewed_sources = skewed.rows.select("src_phrase").distinct()
        sources = union_all(
            [sources, skewed_sources.selectExpr("*", "NULL _entries", "NULL _wanted")]
        )
    matches = _join_source_phrases(
        texts, replace(stage(sources), facts=features.facts), key, **wide
    )
    if skewed:
        longest_word = "array_max(transform(split(trg_phrase, ' '), w -> (length(w) AS n, w AS w))).w"
        keyed_by_word = skewed.rows.withColumn("_word", expr(longest_word))
        word_index = _collect_targets(keyed_by_word, "src_phrase", "_word")
        word_index = word_index.selectExpr(
            "src_phrase", "_word", "struct(_entries, _wanted) AS _list"
        )
        matches = (
            matches.withColumn(
                "_word", explode_outer(expr("if(_wanted IS NULL, _words, NULL)"))
            )
            .join(broadcast(word_index), ["src_phrase", "_word"], "left")
            .withColumns(
                {c: coalesce(c, f"_list.{c}") for c in ("_entries", "_wanted")}
            )
        )
    entry = expr("_entries[_entry]")
    bucket = get("_index", entry["_head"].bitwiseAND(size("_index") - 1))
    return (
        matches.selectExpr("*", "posexplode_outer(_wanted) AS (_entry, _needed)")
        .where("(_needed & ~_held) = 0")
        .where(isnull("_index") | array_contains(bucket, entry["_head"]))
        .withColumns(
            {name: entry[name] for name in features.rows.drop("src_phrase").columns}
        )
        .where(
            (col("trg_phrase") == "")
            | contains("_target", pad_with_spaces("trg_phrase"))
        )
    )


def _collect_targets(features: DataFrame, *by: str) -> DataFrame:
    """Collect each group's features as ``_entries`` and their target Bloom filters as ``_wanted``.

    An entry's ``_head`` is the hash of its target phrase's prefix.
    """
    prefix_hash = F.hash(F.slice(split("trg_phrase", " "), 1, _SHORT_PHRASE)).alias(
        "_head"
    )
    entries = collect_list(struct(*features.drop(*by).columns, prefix_hash)).alias(
        "_entries"
    )
    bloom_filters = transform(
        "_entries.trg_phrase", lambda trg: _word_bloom_filter(split(trg, " "))
    )
    return features.groupBy(*by).agg(entries).withColumn("_wanted", bloom_filters)


def _word_bloom_filter(words: ColumnOrName) -> Column:
    """Build a 64-bit Bloom filter with two bits per word.

    If a text contains a phrase, the phrase's bits are a subset of the text's.
    """

    def add_word(bits: Column, word: Column) -> Column:
        for word_hash in (F.hash(word), shiftright(F.hash(word), 6)):
            bit = call_function("shiftleft", expr("1L"), word_hash.bitwiseAND(63))
            bits = bits.bitwiseOR(bit)
        return bits

    return aggregate(array_remove(words, ""), expr("0L"), add_word)


def _build_ngram_index(tokens: str) -> Column:
    """Build a hash index of the empty phrase and all short n-grams, bucketed by low-order bits.

    Buckets are split one bit at a time, so they stay small regardless of text length.
    """
    words = [f"get({tokens}, i + {offset})" for offset in range(_SHORT_PHRASE)]
    ngram_hashes = (
        f"transform({tokens}, (word, i) -> hash({', '.join(words[:n])}))"
        for n in range(1, _SHORT_PHRASE + 1)
    )
    initial = (
        f"array(array_distinct(concat(array(hash('')), {', '.join(ngram_hashes)})))"
    )
    bit_positions = (
        f"sequence(0, length(bin((size({tokens}) - 1) DIV {_TOKENS_PER_BUCKET})) - 1)"
    )
    splits = (
        f"transform(parts, p -> filter(p, h -> getbit(h, place) = {bit}Y))"
        for bit in (0, 1)
    )
    return expr(
        f"aggregate({bit_positions}, {initial}, (parts, place) -> concat({', '.join(splits)}))"
    )


def _match_from_both_sides(
    texts: DataFrame, features: Staged, key: Sequence[str]
) -> DataFrame:
    """Match source and target phrases separately, then look up those that co-occur in a pair.

    The cost per pair depends on its length, not on how many translations a phrase has.
    """
    sources, targets = (
        FeatureSet.of(as_features(features.rows, column)) for column in FEATURE
    )
    source_hits = _join_source_phrases(texts, sources.table.select("src_phrase"), key)
    target_texts = texts.select(*key, col("trg_tokens").alias("src_tokens"))
    target_hits = (
        _join_source_phrases(target_texts, targets.table.select("src_phrase"), key)
        .select(*key, col("src_phrase").alias("trg_phrase"))
        .distinct()
    )
    return lookup(
        source_hits.join(target_hits.hint("merge"), list(key)), features, FEATURE
    )


def _join_source_phrases(
    texts: DataFrame, features: Staged, key: Sequence[str], **wide: Column
) -> DataFrame:
    """Join features to every n-gram of ``src_tokens`` that equals their source phrase.

    :param wide: additional per-text columns that must not be shuffled with every n-gram.
    """
    passthrough = [
        column for column in texts.columns if column not in ("src_tokens", "trg_tokens")
    ]
    columns = [*passthrough, *wide, "start", *features.rows.columns]
    if features.is_small:
        # Joining on a token hash halves the work: the n-gram string is built only to verify a hit.
        # IS TRUE prevents that comparison from becoming a join key.
        condition = (
            f"{_ngram_hash_sql()} = {_PHRASE_HASH} AND ({_RUN} = src_phrase) IS TRUE"
        )
        ngrams = _candidate_ngrams(
            evaluate_once(texts, **wide) if wide else texts, features
        )
        return ngrams.join(features.join_side(), expr(condition)).select(*columns)

    if not texts.isStreaming and broadcast_bytes(texts.sparkSession) > 0:
        n_texts, n_keys = texts.agg(count("*"), count_distinct(*key)).first()
        if n_texts == n_keys:
            return _join_large_feature_set(texts, n_texts, features, key, wide).select(
                *columns
            )

    ngrams = _candidate_ngrams(texts, features).select(
        *passthrough, "start", expr(f"{_RUN} AS src_phrase")
    )
    matches = lookup(ngrams, features, ["src_phrase"])
    if wide:
        matches = matches.join(
            texts.withColumns(wide).select(*key, *wide).hint("merge"), list(key)
        )
    return matches.select(*columns)


def _join_large_feature_set(
    texts: DataFrame,
    n_texts: int,
    features: Staged,
    key: Sequence[str],
    wide: dict[str, Column],
) -> DataFrame:
    """Join a feature set that is too large to broadcast. Each text must have a unique key.

    A few frequent phrases account for most hits and are still broadcast. The rest use a shuffle
    join, and their hits are joined back to the texts, so the result has the texts' partitioning.
    """
    hashed = features.select("*", expr(f"{_PHRASE_HASH} AS _hash"))
    frequent = _commonest(texts, n_texts, hashed)
    hit_columns = ["start", "_length", *features.rows.drop("src_phrase").columns]
    frequent_hashes = broadcast(frequent.select("_hash").distinct())
    rare_features = hashed.derived(
        hashed.rows.join(frequent_hashes, "_hash", "left_anti")
    )
    ngrams = _candidate_ngrams(texts, features).withColumn(
        "_hash", expr(_ngram_hash_sql())
    )
    # Few n-grams can match a rare phrase, so prefilter before the anti-join and building strings.
    rare_ngrams = (
        drop_sure_misses(ngrams, rare_features, ["_hash"])
        .join(frequent_hashes, "_hash", "left_anti")
        .select(*key, "start", "_length", "_hash", expr(f"{_RUN} AS _run"))
    )
    n_partitions = max(
        estimate_text_tasks(texts), texts.sparkSession.sparkContext.defaultParallelism
    )
    rare_hits = (
        rare_ngrams.join(hashed.join_side(), "_hash")
        .where("(_run = src_phrase) IS TRUE")
        .select(*key, *hit_columns)
        .repartition(n_partitions, *key)
        .groupBy(*key)
        .agg(collect_list(struct(*hit_columns)).alias("_rare"))
    )
    texts = texts.join(rare_hits.hint("merge"), list(key), "left")

    # A negative _length encodes an index into the _rare array, counted from the end.
    rare_indices = expr(
        "if(start = 0 AND _rare IS NOT NULL, sequence(-size(_rare), -1), NULL)"
    )
    condition = f"if(_length > 0, {_ngram_hash_sql()}, NULL) = _hash AND ({_RUN} = src_phrase) IS TRUE"
    is_rare = col("_length") < 0
    rare_hit = element_at("_rare", col("_length"))
    return (
        _candidate_ngrams(
            evaluate_once(texts, **wide) if wide else texts, features, rare_indices
        )
        .join(broadcast(frequent), expr(condition), "left")
        .where(is_rare | col("_hash").isNotNull())
        .withColumns(
            {
                name: when(is_rare, rare_hit[name]).otherwise(col(name))
                for name in hit_columns
            }
        )
        .withColumn("src_phrase", expr(_RUN))
    )


def _commonest(texts: DataFrame, n_texts: int, hashed: Staged) -> DataFrame:
    """Return the most frequent features in a sample of the texts, up to the broadcast limit."""
    fraction = min(
        max(_SAMPLED_TEXTS / (n_texts + 1), _MIN_SAMPLED_SHARE), _MAX_SAMPLED_SHARE
    )
    ngrams = _candidate_ngrams(
        texts.select("src_tokens").sample(fraction, seed=0), hashed
    )
    counts = ngrams.groupBy(expr(f"{_ngram_hash_sql()} AS _hash")).agg(
        count("*").alias("_seen")
    )
    feature_counts = stage(hashed.rows.join(counts.hint("merge"), "_hash"))
    min_count = weight_threshold(
        feature_counts, "_seen", broadcast_bytes(texts.sparkSession)
    )
    return feature_counts.rows.where(col("_seen") >= min_count).drop("_seen")


def _candidate_ngrams(
    texts: DataFrame, features: Staged, extra_lengths: Column | None = None
) -> DataFrame:
    """Return ``start`` and ``_length`` for short n-grams and long ones with a feature's prefix.

    Each prefix sets one bit per phrase length in a bitmap whose size is bounded regardless of the
    number of features. A hash collision only adds an unnecessary candidate.

    :param extra_lengths: an array of additional lengths for each start position, or null.
    """
    lengths = sorted(features.facts["lengths"])
    probe_lengths = nested_literal(
        [n for n in lengths if n <= _SHORT_PHRASE], "array<int>"
    )
    starts = explode_token_positions(texts, col("src_tokens"))
    may_match = "start + _length <= size(_tokens)"
    if lengths and lengths[-1] > _SHORT_PHRASE:
        bucket = expr(f"pmod(shiftright(_opening, 6), {_MAX_OPENINGS}) AS _bucket")
        bit = "shiftleft(1L, (int(_opening & 63) + _length) & 63)"
        prefixes = (
            features.rows.selectExpr("split(src_phrase, ' ') AS _tokens")
            .selectExpr(
                f"{_token_hash_sql('0', _SHORT_PHRASE + 1)} _opening",
                "size(_tokens) _length",
            )
            .where(f"_length > {_SHORT_PHRASE}")
            .groupBy(bucket)
            .agg(expr(f"bit_or({bit}) AS _lengths"))
        )
        starts = starts.withColumn(
            "_opening", expr(_token_hash_sql("start", _SHORT_PHRASE + 1))
        )
        starts = starts.select("*", bucket).join(broadcast(prefixes), "_bucket", "left")
        probe_lengths = when(isnull("_lengths"), probe_lengths).otherwise(
            nested_literal(lengths, "array<int>")
        )
        may_match += f" AND (_length <= {_SHORT_PHRASE} OR (_lengths & {bit}) <> 0)"
    if extra_lengths is not None:
        probe_lengths = when(extra_lengths.isNull(), probe_lengths).otherwise(
            concat(probe_lengths, extra_lengths)
        )
    return starts.withColumn("_length", explode(probe_lengths)).where(may_match)


def _ngram_hash_sql() -> str:
    """Return SQL for an n-gram's hash, which equals the hash of the corresponding phrase."""
    short_cases = " ".join(
        f"WHEN {n} THEN {_token_hash_sql('start', n)}"
        for n in range(1, _SHORT_PHRASE + 1)
    )
    return f"CASE _length {short_cases} ELSE xxhash64(slice(_tokens, start + 1, _length)) END"


def _token_hash_sql(first: str, n: int) -> str:
    """Return SQL hashing `n` tokens from index `first`, equivalent to hashing them as an array."""
    return f"xxhash64({', '.join(f'get(_tokens, {first} + {i})' for i in range(n))})"
