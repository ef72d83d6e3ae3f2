"""DuckDB SQL that computes the final results of :mod:`pairsift.queries.streams`."""

from pairsift.queries.common_sql import (
    NGRAM_FILE,
    SEED,
    SIZE,
    matches,
    seed_phrases,
    selected_pairs,
    with_texts,
)
from pairsift.queries.corpora_sql import TAGGED_WORDS
from pairsift.queries.features_sql import hit_counts
from pairsift.queries.updates_sql import UPDATED_PAIRS

STREAM_ALIGN_LINES = f"""
    SELECT corpus_id, line_no, src, trg, {SIZE} AS size, complete_at
    FROM (SELECT DISTINCT corpus_id, line_no, s.text AS src, t.text AS trg,
                 greatest(s.sent_at, t.sent_at) AS complete_at
          FROM source_lines s JOIN target_lines t USING (corpus_id, line_no))"""

STREAM_WORD_COUNTS = f"""
    SELECT lang, word, count(*) AS freq, min(sent_at) AS first_seen
    FROM {TAGGED_WORDS} GROUP BY ALL"""

STREAM_SEED_FEATURE_HITS = f"""
    SELECT test_set, src_phrase, trg_phrase, count(DISTINCT line_no) AS n_lines,
           min(line_no) AS first_line_no, n_hits
    FROM {seed_phrases()} JOIN ({hit_counts(SEED)}) USING (src_phrase, trg_phrase)
    GROUP BY ALL"""

STREAM_DAILY_FEATURE_HITS = f"""
    SELECT make_timestamp(epoch_us(added_at))::DATE AS added_on, src_phrase, trg_phrase,
           count(*) AS n_hits
    FROM {matches(NGRAM_FILE)} JOIN sentence_pairs ON id = pair_id
    GROUP BY ALL"""

STREAM_SELECTION = with_texts(selected_pairs(matches(NGRAM_FILE)))

STREAM_CANDIDATE_UPDATES = f"""
    SELECT DISTINCT id AS pair_id, size, n_features, norm_len
    FROM {matches(NGRAM_FILE, UPDATED_PAIRS)}"""
