"""DuckDB reference queries for :mod:`pairsift.queries.features`."""

from pairsift.queries.common_sql import (
    ALL_FILE_FEATURES,
    NGRAM_FILE,
    PHRASE_TABLE,
    matches,
    parse_feature_lines,
    seed_phrases,
    starts,
    tokens,
)


def with_match_positions(matches_sql: str) -> str:
    """Build SQL that adds the source phrase's start positions and a relevance score to each match."""
    return f"""(
        SELECT * EXCLUDE (words), {starts("words", "src_phrase")} AS places,
               len(places) / len(words) AS relevance
        FROM {matches_sql}
        JOIN (SELECT pair_id AS id, {tokens("src")} AS words FROM sentence_pairs) USING (id))"""


def hit_counts(features_sql: str) -> str:
    return f"""
        SELECT src_phrase, trg_phrase, count(id) AS n_hits
        FROM {features_sql} LEFT JOIN {matches(features_sql)} USING (src_phrase, trg_phrase)
        GROUP BY ALL"""


def _is_unmatchable(phrase: str) -> str:
    without_whitespace = f"coalesce(array_to_string({tokens(phrase)}, ''), '')"
    return f"contains({phrase}, '  ') OR replace({phrase}, ' ', '') <> {without_whitespace}"


_FILE_LINES = """(
    SELECT 'ngram_lines' AS feature_file, * FROM ngram_lines
    UNION ALL SELECT 'phrase_lines', * FROM phrase_lines)"""

CHECK_FEATURE_FILES = f"""
    SELECT feature_file, line_no, text,
           CASE WHEN src_phrase = '' THEN 'empty_source'
                WHEN src_phrase IN ('.', ',') THEN 'stop_feature'
                WHEN {_is_unmatchable("src_phrase")} OR {_is_unmatchable("trg_phrase")}
                    THEN 'unmatchable'
                WHEN line_no > min(line_no) OVER (PARTITION BY feature_file, src_phrase, trg_phrase)
                    THEN 'repeat' END AS reason
    FROM {parse_feature_lines(_FILE_LINES)} QUALIFY reason IS NOT NULL"""

SEED_FEATURES = f"""
    SELECT src_phrase, trg_phrase, count(*) AS n_occurrences FROM {seed_phrases()} GROUP BY ALL"""

MATCH_PHRASES = f"""
    SELECT src_phrase, id AS pair_id FROM {matches(NGRAM_FILE)} WHERE trg_phrase = ''"""

MATCH_PHRASE_PAIRS = (
    f"SELECT src_phrase, trg_phrase, id AS pair_id FROM {matches(PHRASE_TABLE)}"
)

SEARCH_POSTINGS = f"""
    SELECT src_phrase, trg_phrase, id AS pair_id, places[1]::INT AS first_start,
           len(places)::INT AS n_occurrences
    FROM {with_match_positions(matches(ALL_FILE_FEATURES))}"""

FEATURE_HITS = hit_counts(ALL_FILE_FEATURES)

RANK_HITS_BY_RELEVANCE = f"""
    SELECT src_phrase, trg_phrase, id AS pair_id, relevance,
           row_number() OVER (
               PARTITION BY src_phrase, trg_phrase ORDER BY relevance DESC, id) AS hit_rank
    FROM {with_match_positions(matches(NGRAM_FILE))}"""

_SEED_AS_CORPUS = "(SELECT line_no AS id, text AS src, '' AS trg FROM testset_lines)"
PHRASE_SOURCES = (
    f"(SELECT DISTINCT run, src_phrase, '' AS trg_phrase FROM {PHRASE_TABLE})"
)

FILTER_PHRASE_PAIRS_BY_SEED = f"""
    SELECT test_set, src_phrase, entry.trg_phrase, count(*) AS n_lines
    FROM {matches(PHRASE_SOURCES, _SEED_AS_CORPUS)}
    JOIN {PHRASE_TABLE} entry USING (src_phrase) JOIN testset_lines ON line_no = id
    GROUP BY ALL"""

LONGEST_SEED_MATCHES = f"""
    WITH RECURSIVE
    lines AS (SELECT line_no, {tokens("text")} AS words FROM testset_lines),
    texts AS MATERIALIZED (
        SELECT ' ' || array_to_string({tokens("src")}, ' ') || ' ' AS line FROM sentence_pairs),
    held AS (
        SELECT line_no, unnest(range(len(words))) AS start, 0 AS n, '' AS phrase, 0::BIGINT AS hits
        FROM lines
        UNION ALL
        SELECT line_no, start, n, phrase, count(*)
        FROM (SELECT line_no, start, n + 1 AS n,
                     array_to_string(words[start + 1 : start + held.n + 1], ' ') AS phrase
              FROM held JOIN lines USING (line_no) WHERE start + held.n < len(words))
        JOIN texts ON contains(line, ' ' || phrase || ' ')
        GROUP BY ALL),
    longest AS (
        FROM held WHERE n > 0
        QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY n DESC, start) = 1)
    SELECT line_no, coalesce(n, 0)::INT AS n_tokens, start::INT AS start, phrase,
           coalesce(hits, 0) AS n_hits
    FROM lines LEFT JOIN longest USING (line_no)"""
