"""Simple DuckDB reference queries for the parts of :mod:`pairsift.llm.queries` SQL can express."""

_WORD = r"'[^\x20\x09-\x0D]+'"

_TEXTS = f"""
    texts AS (
        SELECT doc_id, body, regexp_extract_all(body, {_WORD}) AS words
        FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents))"""


def _word_windows_sql(width: int) -> str:
    return f"""(
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                         ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
        QUALIFY count(*) OVER ahead = {width})"""


DEDUP_PASSAGES = f"""
    WITH {_TEXTS},
    removed AS (
        SELECT doc_id, unnest(range(place, place + 13)) AS place
        FROM (FROM {_word_windows_sql(13)} QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
        ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(joined, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
        FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 20"""

QUALITY_VERDICTS = f"""
    WITH {_TEXTS},
    repeats AS (
        SELECT doc_id, len(list_distinct(flatten(list(range(place, place + 3))))) AS n_covered
        FROM (FROM {_word_windows_sql(3)} QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
        GROUP BY doc_id),
    parts AS (
        SELECT *, list_filter(split(body, chr(10)), lambda l: regexp_matches(l, {_WORD})) AS lines,
               len(list_filter(words, lambda w: w SIMILAR TO '[^a-z]*[A-Z][^a-z]*')) AS n_upper,
               len(regexp_extract_all(body, '[0-9]')) AS n_digits
        FROM texts)
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
               AND word_chars BETWEEN 2 * n_words AND 15 * n_words
               AND 10 * n_upper <= 6 * n_words AND 2 * n_digits <= word_chars AS kept
    FROM parts LEFT JOIN repeats USING (doc_id)"""
