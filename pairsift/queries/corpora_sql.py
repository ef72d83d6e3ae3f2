"""DuckDB reference queries for :mod:`pairsift.queries.corpora`."""

from pairsift.queries.common_sql import SIZE, pieces, seed_pieces, sides, tokens

TAGS = """(
    SELECT corpus_id, string_split(src_path, '.')[-1] AS src_lang,
           string_split(trg_path, '.')[-1] AS trg_lang
    FROM corpus_files)"""


def file_lines(table: str) -> str:
    return f"""(
        SELECT corpus_id, text,
               row_number() OVER (PARTITION BY corpus_id ORDER BY line_no) - 1 AS line_index
        FROM (SELECT DISTINCT corpus_id, line_no, text FROM {table}))"""


def postings(corpus_sql: str) -> str:
    return f"""
        SELECT side, term, pair_id, list(place::INT ORDER BY place) AS positions
        FROM (SELECT side, pair_id, unnest(words) AS term, unnest(range(len(words))) AS place
              FROM (SELECT *, {tokens("text")} AS words FROM {sides(corpus_sql)}))
        GROUP BY side, term, pair_id"""


ALIGNED_LINES = f"""(
    SELECT corpus_id, line_index, s.text AS src, t.text AS trg
    FROM {file_lines("source_lines")} s
    JOIN {file_lines("target_lines")} t USING (corpus_id, line_index))"""

PREPARED_PAIRS = f"""(
    SELECT corpus_id, line_index, src_lang, trg_lang, src, trg, {SIZE} AS size
    FROM {ALIGNED_LINES} JOIN {TAGS} USING (corpus_id)
    WHERE src_lang <> trg_lang)"""

CHECK_FILE_ALIGNMENT = f"""
    SELECT *, least(src_lines, trg_lines) AS n_pairs, abs(src_lines - trg_lines) AS n_unpaired,
           CASE WHEN src_lang = trg_lang THEN 'same_language'
                WHEN src_lines <> trg_lines THEN 'unequal'
                WHEN src_lines = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM (SELECT *,
                 (SELECT count(DISTINCT line_no) FROM source_lines l
                  WHERE l.corpus_id = f.corpus_id) AS src_lines,
                 (SELECT count(DISTINCT line_no) FROM target_lines l
                  WHERE l.corpus_id = f.corpus_id) AS trg_lines
          FROM {TAGS} f)"""

TAGGED_WORDS = f"""(
    SELECT corpus_id, if(is_source, src_lang, trg_lang) AS lang, sent_at,
           unnest({pieces("text")}) AS word
    FROM (SELECT *, true AS is_source FROM source_lines UNION SELECT *, false FROM target_lines)
    JOIN {TAGS} USING (corpus_id)
    WHERE src_lang <> trg_lang)"""

CORPUS_WORD_COUNTS = f"""
    SELECT corpus_id, lang, word, count(*) AS freq FROM {TAGGED_WORDS} GROUP BY ALL"""

ORIENT_CORPORA = f"""
    SELECT corpus_id, line_index, if(src_lang = 'qab', p.src, p.trg) AS src,
           if(src_lang = 'qab', p.trg, p.src) AS trg, size, src_lang = 'qaa' AS swapped
    FROM {PREPARED_PAIRS} p
    WHERE src_lang IN ('qaa', 'qab') AND trg_lang IN ('qaa', 'qab')"""

TERM_POSTINGS = postings("sentence_pairs")

TERM_DICTIONARY = f"""
    SELECT side, term, count(DISTINCT pair_id) AS n_pairs, count(*) AS freq,
           n_pairs / (SELECT count(*) FROM sentence_pairs) AS pair_share
    FROM (SELECT side, pair_id, unnest({tokens("text")}) AS term FROM {sides()})
    GROUP BY side, term"""

PAIR_SIZE_DISTRIBUTION = f"""
    SELECT size, n_pairs,
           sum(n_pairs) OVER (ORDER BY size) / sum(n_pairs) OVER () AS cumulative_share
    FROM (SELECT {SIZE} AS size, count(*) AS n_pairs FROM sentence_pairs GROUP BY ALL)"""

TOKEN_COUNT_MISMATCHES = f"""
    SELECT pair_id, side, len({pieces("text")})::INT AS n_pieces,
           len({tokens("text")})::INT AS n_tokens
    FROM {sides()} WHERE n_pieces <> n_tokens"""

SEED_UNKNOWN_WORDS = f"""
    SELECT test_set, word, count(*) AS freq, count(DISTINCT line_no) AS n_lines
    FROM (SELECT test_set, line_no, unnest({seed_pieces("text")}) AS word FROM testset_lines)
    WHERE word <> '' AND word NOT IN (SELECT word FROM {TAGGED_WORDS} WHERE lang = 'qaa')
    GROUP BY ALL"""
