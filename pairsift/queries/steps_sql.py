"""DuckDB SQL equivalents of the queries in :mod:`pairsift.queries.steps`."""

from pairsift.queries.common_sql import (
    SEED,
    SIZE,
    top_n,
    matches,
    parse_feature_lines,
    pieces,
    ranked_matches,
    pair_scores,
    seed_pieces,
    sides,
    tokens,
)
from pairsift.queries.corpora_sql import ALIGNED_LINES, CHECK_FILE_ALIGNMENT
from pairsift.queries.scores_sql import EXPLAIN_PAIR_SCORES

_ALL_PAIRS = "(SELECT count(*) FROM sentence_pairs)"

WHITESPACE_TOKENS = f"SELECT pair_id, side, {tokens('text')} AS tokens FROM {sides()}"

SPACE_TOKENS = f"SELECT pair_id, side, {pieces('text')} AS pieces FROM {sides()}"

SEED_TOKENS = f"SELECT line_no, {seed_pieces('text')} AS pieces FROM testset_lines"

WITH_SIZE = f"SELECT pair_id, {SIZE} AS size FROM sentence_pairs"

ALIGN_LINES = f"SELECT * FROM {ALIGNED_LINES}"

CORPUS_STATS = f"""
    SELECT corpus_id, src_lang, trg_lang, src_lines AS num_lines
    FROM ({CHECK_FILE_ALIGNMENT}) WHERE src_lang <> trg_lang"""

WRITE_CORPUS = f"""
    SELECT pair_id, 'qaa' AS src_lang, 'qab' AS trg_lang, src, trg, {SIZE} AS size
    FROM sentence_pairs"""

PARSE_FEATURES = (
    f"SELECT line_no, src_phrase, trg_phrase FROM {parse_feature_lines('phrase_lines')}"
)

WRITE_NGRAMS = f"SELECT src_phrase, trg_phrase FROM {SEED}"

RANK_IN_FEATURE = f"""
    SELECT src_phrase, trg_phrase, id AS pair_id, size, norm_len, pos
    FROM {ranked_matches(matches(), _ALL_PAIRS)}"""

COLLECT_EXPONENTS = f"""
    SELECT pair_id, list_transform(positions, lambda pos: pos + log2(norm_len)) AS exponents, score
    FROM ({EXPLAIN_PAIR_SCORES})"""

RANK_SCORES = f"""
    SELECT id AS pair_id, score, rank FROM {top_n(pair_scores(ranked_matches(matches(), 100_000)), _ALL_PAIRS)}"""
