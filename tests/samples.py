"""Small synthetic input tables for the tests, deliberately full of malformed text.

About a third of the pairs share the same text. Ties, nulls, duplicates and gaps are common.
"""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pairsift.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    columns = [[row[i] for row in rows] for i in range(len(fields))]
    return pa.table(columns, schema=pa.schema(fields))


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def make_corpus_df(spark: SparkSession, corpus: dict) -> DataFrame:
    rows = [(pair_id, *texts) for pair_id, texts in corpus.items()]
    return make_df(spark, rows, "pair_id long, src string, trg string")


def make_lines_df(spark: SparkSession, lines: Sequence[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(lines)), "line_no long, text string")


def add_file(data_dir: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table in the data directory as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(rows, SCHEMAS[table_name]), table_dir / file_name)


_random = random.Random(7)
_SOURCE_WORDS = [*"aaabbcdeA.,é", "e\N{COMBINING ACUTE ACCENT}", "🙂", "！"]
_TARGET_WORDS = ["x", "x", "y", "y", "z", "w", "ñ", "."]
_EDGE_CASE_WORDS = ["|||", "a\xa0b", "\u200ba", "b\x85", "\x01c", '"', "\\", "q" * 300]
_EDGE_CASE_SEPARATORS = ["  ", "\t", " \t", "\u3000", "\u2028", "\x1f"]


def _random_text(
    words: Sequence[str], separators: Sequence[str] = tuple(_EDGE_CASE_SEPARATORS)
) -> str:
    if _random.random() < 0.06:
        return _random.choice(["", " ", "   ", "\t", "\xa0"])
    parts = [_random.choice(["", "", "", "", " ", "\xa0"])]
    for _ in range(_random.choice([1, 2, 3, 4, 5, 6, 8, 12])):
        parts.append(
            _random.choice(_EDGE_CASE_WORDS if _random.random() < 0.05 else words)
        )
        parts.append(_random.choice(separators) if _random.random() < 0.06 else " ")
    return "".join(parts if _random.random() < 0.2 else parts[:-1])


def _maybe_null(value: object) -> object:
    return None if _random.random() < 0.06 else value


def _random_timestamp() -> datetime:
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(
        hours=_random.randrange(0, 72, 6)
    )


def _random_pair_content() -> tuple:
    origin = _maybe_null(
        _random.choice(["big.example"] * 4 + ["Big.example", "small.example", ""])
    )
    if _random.random() < 1 / 3:
        return origin, "a b a b c .", "x y z ."
    separators = [*_EDGE_CASE_SEPARATORS, "\n", "\r\n"]
    return (
        origin,
        _maybe_null(_random_text(_SOURCE_WORDS, separators)),
        _maybe_null(_random_text(_TARGET_WORDS, separators)),
    )


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    all_rows = rows + _random.sample(rows, len(rows) // 5)
    _random.shuffle(all_rows)
    return all_rows


def _random_update(update_id: int) -> tuple:
    is_deleted = _random.random() < 0.3
    content = (None, None, None) if is_deleted else _random_pair_content()
    return (
        update_id,
        2**33 + 3 * _random.randrange(130, 170),
        is_deleted,
        *content,
        _random_timestamp(),
    )


def _random_corpus_lines(
    line_counts: dict[int, int], words: Sequence[str]
) -> list[tuple]:
    rows = [
        (corpus_id, line_no, _random_text(words), _random_timestamp())
        for corpus_id, n_lines in line_counts.items()
        for line_no in _random.sample(range(n_lines + 3), n_lines)
    ]
    return _with_duplicates(rows)


def _random_phrase(words: Sequence[str]) -> str:
    return " ".join(_random.choices(words, k=_random.choice([1, 1, 2, 2, 3, 4])))


_MALFORMED_LINES = [
    "",
    " ",
    "|||",
    "||| x",
    ".",
    ", ||| x",
    "a  b",
    "a\tb",
    "a |||| x",
    "b || y",
]
_LONG_LINE = " ".join(_random.choices(_SOURCE_WORDS, k=60))

TABLES = {
    "sentence_pairs": [
        (2**33 + 3 * i, *_random_pair_content(), _maybe_null(_random_timestamp()))
        for i in range(150)
    ]
    + [(-5, "small.example", _LONG_LINE, "x", _random_timestamp())],
    "pair_updates": _with_duplicates(
        [_random_update(i) for i in _random.sample(range(1000), 70)]
    ),
    "corpus_files": [
        (1, "v1.2/web.qaa", "v1.2/web.qab"),
        (2, "other way.qab", "other way.qaa"),
        (3, "qaa.txt", "qab.txt"),
        (4, "LOUD.QAA", "LOUD.QAB"),
        (5, "no lines.qaa", "no lines.qab"),
        (6, "half.qaa", "half.qab"),
        (7, "v1.2/undotted", "ends in a dot."),
    ],
    "source_lines": _random_corpus_lines(
        {1: 40, 2: 9, 3: 4, 4: 4, 6: 3, 7: 3, 99: 3}, _SOURCE_WORDS
    ),
    "target_lines": _random_corpus_lines(
        {1: 40, 2: 12, 3: 4, 4: 4, 7: 3, 99: 3}, _TARGET_WORDS + ["a", "b"]
    ),
    "testset_lines": [
        (
            3 * i,
            "news" if i % 3 else "law/é",
            _random_text(_SOURCE_WORDS),
            _maybe_null(_random_text(_TARGET_WORDS)),
        )
        for i in range(14)
    ]
    + [
        (100, "unmatched", "nothing known", None),
        (101, "blank", "", ""),
        (102, "news", "a ||| x  b", "x y"),
        (103, "news", f"new {_LONG_LINE[20:-12]} new a b", "x y z"),
    ],
    "ngram_lines": list(
        enumerate(
            [
                *(_random_phrase(_SOURCE_WORDS) for _ in range(60)),
                "a b a b c .",
                *_MALFORMED_LINES,
            ]
        )
    ),
    "phrase_lines": list(
        enumerate(
            [
                f"{_random_phrase(_SOURCE_WORDS)} ||| {_random_phrase(_TARGET_WORDS)} ||| 0.5"
                for _ in range(90)
            ]
            + ["a", "\tb |||", "a b a b c|||x y z .", "a ||| x  y", *_MALFORMED_LINES]
        )
    ),
    "selection_requests": [
        (1, "news", "qaa", "qab", 1000),
        (2, "news", " qaa", "qab ", 3),
        (3, "news", "qaa", "qab", 3),
        (4, "law/é", "qab", "qaa", 7),
        (5, "news", "qaa", "qab", 0),
        (6, "unmatched", "qab", "qaa", 5),
        (7, None, "qaa", "qab", 5),
        (8, "poetry", "qaa", "qab", 5),
        (9, "news", "qaa", "qaa", -1),
        (10, "news", None, "qab", 5),
        (11, "news", "QAA", "qab", 5),
        (12, None, "qaa", "qab", None),
    ],
    "documents": [
        (i, _maybe_null("\n".join(_random_text(_SOURCE_WORDS) for _ in range(3))))
        for i in range(120)
    ],
    "benchmark": [(1, "a b\nc d ."), (2, "e ||| x a a"), (3, None)],
    # Synthetic chat turns, some with duplicate turn numbers.
    "conversations": [
        (
            i % 12,
            _maybe_null(_random.randrange(6)),
            _maybe_null(role),
            _maybe_null(_random_text(_SOURCE_WORDS, ["\n"])),
        )
        for i, role in enumerate(
            _random.choices(["user", "assistant", "User"], [5, 5, 1], k=300)
        )
    ],
}

CORPUS = {pair_id: (src, trg) for pair_id, _, src, trg, _ in TABLES["sentence_pairs"]}
SEED = [text for _, _, text, _ in TABLES["testset_lines"]]
NGRAM_LINES = [text for _, text in TABLES["ngram_lines"]]
PHRASE_LINES = [text for _, text in TABLES["phrase_lines"]]
