"""Synthetic documents for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import data_folder

Document = tuple[int | None, str | None]

# Column names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_NAMES = (
    "doc",
    "variant",
    "spans",
    "row",
    "kept",
    "score",
    "n_words",
    "fingerprint",
    "rank",
    "a.b",
)


def make_documents_df(
    spark: SparkSession, docs: list[Document], clashing: bool = False
) -> DataFrame:
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
            "text": pa.array([text for _, text in docs], pa.string()),
        }
    )
    df = spark.createDataFrame(table).repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("own"))) if clashing else df


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"wörd{rng.randrange(vocabulary):x}" for _ in range(n_words))


def overlapping_documents(
    seed: int, n_docs: int = 60, vocabulary: int = 5000
) -> list[Document]:
    """Generate documents with shuffled IDs that mix random words with substrings of one another."""
    rng = random.Random(seed)
    texts = [random_text(rng, 80, vocabulary)]
    while len(texts) < n_docs:
        parts = []
        for _ in range(rng.randrange(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            parts += [
                source[start : start + rng.randrange(400)],
                random_text(rng, rng.randrange(20)),
            ]
        texts.append(
            rng.choice([rng.choice(" \n\t").join(parts)] * 4 + [rng.choice(texts)])
        )
    return list(zip(rng.sample(range(-50, 2**40, 2**30), n_docs), texts, strict=True))


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, duplicate rows and IDs, unusual characters, long texts."""
    rng = random.Random(0)
    shared_text = random_text(rng, 60)
    other_text = random_text(rng, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "One"),
        (5, "TWO  Wörds"),
        (6, shared_text),
        (6, shared_text),
        (7, f"{random_text(rng, 5)}\n\n{shared_text} "),
        (7, other_text),
        (7, f"{other_text} tail"),
        (None, shared_text),
        (None, None),
        (8, "no break em \x00nul \x1c\x85 İSTANBUL ΟΔΟΣ é 😀 漢字 it's 1234 <|x|>"),
        (9, "la " * 3000),
        (10, "x" * 70_000),
        (11, f"{random_text(rng, 30_000)} {shared_text} {random_text(rng, 20)}"),
        (12, "la " * 20),
    ]


def load_rows(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{name}.parquet").to_pylist()


def load_documents(scale: str = "sf0.001") -> list[Document]:
    return [(row["doc_id"], row["text"]) for row in load_rows("documents", scale)]


def sorted_distinct_documents(docs: list[Document]) -> list[Document]:
    """Deduplicate documents and sort by ID (nulls last), then by Spark's signed text hash."""

    def sort_key(doc: Document) -> tuple:
        digest = xxhash.xxh64_digest((doc[1] or "").encode(), 42)
        return doc[0] is None, doc[0] or 0, int.from_bytes(digest, "big", signed=True)

    return sorted(set(docs), key=sort_key)
