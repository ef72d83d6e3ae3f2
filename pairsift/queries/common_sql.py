"""DuckDB SQL fragments shared by the reference queries.

They favor readability over speed and deliberately use different algorithms from the Spark
operators: phrases are matched by substring search and positions come from one window per feature.

A corpus has ``id``, ``src`` and ``trg`` columns. A feature table has the source and target phrases
and a ``run`` column that identifies each independent selection.
"""

# Token delimiters, and the additional characters trimmed from the ends of a seed line.
_WHITE_SPACE = r"\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}"
_OUTER_SPACE = _WHITE_SPACE + r"\x{85}\x{a0}\x{2007}\x{202f}"


def tokens(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^{_WHITE_SPACE}]+')"


def pieces(text: str) -> str:
    return f"""CASE WHEN {text} = '' THEN ['']
                    WHEN rtrim({text}, ' ') <> '' THEN string_split(rtrim({text}, ' '), ' ')
                    ELSE [] END"""


def seed_pieces(text: str) -> str:
    trim_pattern = f"^[{_OUTER_SPACE}]+|[{_OUTER_SPACE}]+$"
    return f"string_split(regexp_replace({text}, '{trim_pattern}', '', 'g'), ' ')"


def extract_field(line: str, position: int) -> str:
    trim_pattern = r"^[\x00-\x20]+|[\x00-\x20]+$"
    return f"regexp_replace(split_part({line}, '|||', {position}), '{trim_pattern}', '', 'g')"


def starts(token_list: str, phrase: str) -> str:
    """Build SQL for the zero-based start positions of a phrase in a token list."""
    phrase_tokens = f"string_split({phrase}, ' ')"
    return f"""list_filter(range(len({token_list})),
                           lambda i: {token_list}[i + 1 : i + len({phrase_tokens})] = {phrase_tokens})"""


def ngrams(relation: str, token_list: str, max_order: int = 3) -> str:
    return f"""(
        SELECT * EXCLUDE (words), array_to_string(words[start + 1 : start + n], ' ') AS ngram
        FROM (SELECT *, unnest(range(len(words) - n + 1))::INT AS start
              FROM (SELECT *, {token_list} AS words, unnest(range(1, {max_order + 1}))::INT AS n
                    FROM {relation})))"""


def parse_feature_lines(relation: str, line: str = "text") -> str:
    return f"(SELECT *, {extract_field(line, 1)} AS src_phrase, {extract_field(line, 2)} AS trg_phrase FROM {relation})"


def valid_feature_lines(relation: str, line: str = "text") -> str:
    return f"(SELECT * FROM {parse_feature_lines(relation, line)} WHERE src_phrase NOT IN ('.', ','))"


def seed_phrases(
    relation: str = "testset_lines", text: str = "text", max_order: int = 3
) -> str:
    return valid_feature_lines(ngrams(relation, seed_pieces(text), max_order), "ngram")


def features(phrases_sql: str, run: str = "0") -> str:
    return f"(SELECT DISTINCT {run} AS run, src_phrase, trg_phrase FROM {phrases_sql})"


def sides(corpus_sql: str = "sentence_pairs") -> str:
    return f"""(
        SELECT pair_id, unnest(['src', 'trg']) AS side, unnest([src, trg]) AS text FROM {corpus_sql})"""


SIZE = f"(len({pieces('src')}) + len({pieces('trg')}))::INT"
PAIRS = "(SELECT pair_id AS id, src, trg FROM sentence_pairs)"
SWAPPED_PAIRS = "(SELECT pair_id AS id, trg AS src, src AS trg FROM sentence_pairs)"
SEED = features(seed_phrases())
SEED_BY_SET = features(seed_phrases(), run="test_set")
NGRAM_FILE = features(valid_feature_lines("ngram_lines"))
PHRASE_TABLE = features(valid_feature_lines("phrase_lines"))
ALL_FILE_FEATURES = f"(FROM {NGRAM_FILE} UNION FROM {PHRASE_TABLE})"
FIVE_PERCENT_BUDGET = "(SELECT (count(*) + 19) // 20 FROM sentence_pairs)"


def matches(features_sql: str = SEED, corpus_sql: str = PAIRS) -> str:
    """Build SQL for one row per run, feature and matching pair, with the pair's size and norm_len."""
    return f"""(
        WITH texts AS MATERIALIZED (
            SELECT id, {SIZE} AS size, list_distinct({tokens("src")}) AS words,
                   ' ' || array_to_string({tokens("src")}, ' ') || ' ' AS src_line,
                   ' ' || array_to_string({tokens("trg")}, ' ') || ' ' AS trg_line
            FROM {corpus_sql})
        SELECT run, src_phrase, trg_phrase, id, size,
               count(*) OVER (PARTITION BY run, id) AS n_features, size / n_features AS norm_len
        FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM texts)
        JOIN {features_sql} ON word = split_part(src_phrase, ' ', 1)
        WHERE contains(src_line, ' ' || src_phrase || ' ')
          AND (trg_phrase = '' OR contains(trg_line, ' ' || trg_phrase || ' ')))"""


def ranked_matches(matches_sql: str, limit: int | str, ties: str = "id") -> str:
    return f"""(
        SELECT *, row_number() OVER (
                      PARTITION BY run, src_phrase, trg_phrase ORDER BY norm_len, {ties}) - 1 AS pos
        FROM {matches_sql} QUALIFY pos < {limit})"""


def pair_scores(ranked_matches_sql: str, decay: str = "0.5") -> str:
    return f"""(
        SELECT run, id, size,
               round(ln(sum(pow(base, pos - lowest))) + lowest * ln(base) - ln(norm_len), 9)
                   AS score
        FROM (SELECT *, {decay}::DOUBLE AS base, min(pos) OVER (PARTITION BY run, id) AS lowest
              FROM {ranked_matches_sql})
        GROUP BY run, id, size, norm_len, lowest, base)"""


def top_n(scores_sql: str, n: int | str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY run ORDER BY score DESC, id) - 1 AS rank
        FROM {scores_sql} QUALIFY rank < {n})"""


def selected_pairs(
    matches_sql: str, n: int | str = 100_000, decay: str = "0.5", ties: str = "id"
) -> str:
    """Build SQL for the run, id, size, score and rank of the top `n` matched pairs per run."""
    return top_n(pair_scores(ranked_matches(matches_sql, n, ties), decay), n)


def replicate_per_run(matches_sql: str, runs: str) -> str:
    """Build SQL that replicates the matches for each element of `runs`, using it as ``run``."""
    return f"(SELECT * EXCLUDE (run), unnest({runs}) AS run FROM {matches_sql})"


def with_texts(selection_sql: str, corpus_sql: str = PAIRS, lead: str = "") -> str:
    return f"SELECT {lead} id AS pair_id, src, trg, score FROM {selection_sql} JOIN {corpus_sql} USING (id)"
