import random

import pytest

from pairsift.llm.token_counts import (
    AllocationRule,
    count_section_tokens,
    join_fields,
    add_prose_sections,
)
from pairsift.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.samples import make_documents_df, edge_case_documents

SCHEMA = "text string, sections array<struct<name: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def brute_force(
    tokens: list[bytes], text: str, sections: list[tuple], rule: AllocationRule
) -> list:
    byte_to_char = [i for i, character in enumerate(text) for _ in character.encode()]
    counts = {name: [0, 0] for name, _, _ in sections}
    for token in tokens:
        token_chars, byte_to_char = (
            set(byte_to_char[: len(token)]),
            byte_to_char[len(token) :],
        )
        overlaps = {
            name: len(token_chars & set(range(a, b))) for name, a, b in sections
        }
        names = [name for name, size in overlaps.items() if size]
        if names:
            choices = [names[0], names[-1], max(names, key=overlaps.get)]
            assigned_section = dict(zip(AllocationRule, choices, strict=True))[rule]
            counts[assigned_section][0] += 1
            counts[assigned_section][1] += len(names) > 1
    return [(*section, *counts[section[0]]) for section in sections]


@pytest.mark.parametrize("rule", AllocationRule)
def test_matches_brute_force(spark, ranks, rule):
    rng = random.Random(0)
    encoding = tiktoken_encoding(ranks)
    docs = []
    for _ in range(60):
        text = "".join(
            rng.choices([" information", " the", "é", "😀", "漢", "\n", "ing"], k=15)
        )
        bounds = sorted(rng.choices(range(len(text) + 1), k=12))
        docs.append(
            (text, [(f"s{i}", bounds[i], bounds[i + 1]) for i in range(11) if i % 4])
        )
    for row in count_section_tokens(
        spark.createDataFrame(docs, SCHEMA), ranks, rule
    ).collect():
        tokens = encoding.decode_tokens_bytes(encoding.encode_ordinary(row.text))
        expected = brute_force(tokens, row.text, row.sections, rule)
        assert list(map(tuple, row.section_tokens)) == expected
        assert (
            row.n_tokens
            == len(tokens)
            == row.n_unassigned + sum(s[3] for s in expected)
        )


def test_prose_sections_cover_all_tokens_in_edge_case_rows(spark, ranks):
    docs = [
        *edge_case_documents(),
        (20, "Hi there. More\ntext\nBye"),
        (21, "a" + " " * 150_000 + "b"),
    ]
    rows = count_section_tokens(
        add_prose_sections(make_documents_df(spark, docs, clashing=True)), ranks
    ).collect()
    encode = tiktoken_encoding(ranks).encode_ordinary
    assert len(rows) == len(docs)
    assert all(
        (r.n_tokens, r.n_unassigned) == (len(encode(r.text or "")), 0) for r in rows
    )
    (row,) = (row for row in rows if row.doc_id == 20)
    assert [row.text[a:b] for _, a, b in row.sections] == [
        "Hi there. ",
        "More\ntext\n",
        "Bye",
    ]


def test_malformed_sections_and_long_whitespace_run(spark, ranks):
    sections = [
        ("b", 3, 99),
        None,
        ("a", None, 7),
        ("reversed", 9, 2),
        (None, 20, None),
    ]
    docs = [("one two three", sections), (" " * 1_100_000 + "x", None)]
    first, second = count_section_tokens(
        spark.createDataFrame(docs, SCHEMA), ranks
    ).collect()
    expected = [
        ("a", 0, 7, 2),
        ("b", 7, 13, 1),
        ("reversed", 13, 13, 0),
        (None, 13, 13, 0),
    ]
    assert [section[:4] for section in first.section_tokens] == expected
    assert second.n_unassigned == second.n_tokens == 1_100_000


def test_join_fields_creates_one_section_per_field(spark, ranks):
    df = spark.createDataFrame(
        [("Hello", None, "big world")], "a string, b string, c string"
    )
    row = count_section_tokens(join_fields(df, ["a", "b", "c"], " - "), ranks).first()
    assert [(s.name, s.n_tokens) for s in row.section_tokens] == [
        ("a", 1),
        ("b", 0),
        ("c", 2),
    ]
    assert (row.text, row.n_unassigned) == ("Hello -  - big world", 3)


def test_empty_table(spark, ranks):
    assert count_section_tokens(
        add_prose_sections(make_documents_df(spark, [])), ranks
    ).isEmpty()
