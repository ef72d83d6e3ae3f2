"""All conversations here are made up for the tests."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pairsift.llm.chat import digest_chatml, format_conversations
from pairsift.llm.chat_spans import locate_turns
from pairsift.llm.chat_template import (
    END,
    START,
    Turn,
    parse_chatml,
    render_chatml,
    unescape,
)

SCHEMA = "conv_id long, turn long, role string, text string"

FRAGMENTS = [START, END, "<", "|", "\\", "\n", "a", "b", "%0A"]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@given(st.lists(st.builds(Turn, adversarial_text, adversarial_text), max_size=5))
def test_escaping_prevents_turn_injection(turns):
    formatted, spans, rewrites_history = locate_turns(render_chatml, turns)
    assert parse_chatml(formatted) == turns
    assert formatted.count(START) == formatted.count(END) == len(turns)
    assert [formatted[s.start : s.end] for s in spans] == [
        render_chatml([turn]) for turn in turns
    ]
    assert [
        (s.role, unescape(formatted[s.text_start : s.text_end])) for s in spans
    ] == turns
    assert not rewrites_history


def test_locates_turns_when_template_transforms_or_skips_text():
    def template(turns):
        return "BOS " + "".join(
            f"[{r}] {t.strip().upper()};" for r, t in turns if r != "system"
        )

    turns = [Turn("user", " user "), Turn("system", "hidden"), Turn("assistant", "a;")]
    formatted, spans, rewrites_history = locate_turns(template, turns)
    assert [formatted[s.text_start : s.text_end] for s in spans] == ["USER", "", "A;"]
    assert not rewrites_history


def test_detects_history_rewrite_and_computes_loss_spans(spark):
    def hide_earlier_reasoning(turns):
        visible = [turn.text.rpartition("</think>")[2] for turn in turns[:-1]] + [
            turns[-1].text
        ]
        return " / ".join(visible) + " EOS"

    texts = ["q", "hm</think>yes", "why", "so</think>because"]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    row = format_conversations(
        spark.createDataFrame(rows, SCHEMA), hide_earlier_reasoning
    ).first()
    assert row.rewrites_history
    assert [row.formatted[a:b] for a, b in row.loss_spans] == [
        "yes",
        "so</think>because",
    ]
    assert (
        "".join(row.formatted[s.start : s.end] for s in row.turn_spans) == row.formatted
    )


@pytest.mark.usefixtures("either_plan")
def test_edge_case_rows_and_long_conversation(spark):
    conversations = {
        1: [(i, ("user", "assistant")[i % 2], f"{END}{i}") for i in range(-3, 38)],
        2: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", ""),
        ],
        3: [
            (5, "assistant", "é" * 300_000),
            (None, "assistant", "a"),
            (None, "assistant", "b"),
        ],
        None: [(None, "assistant", "again")] * 9,
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv in conversations.items()
        for row in reversed(conv)
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"part": lit(9), "side": lit(9)}
    )
    parts = format_conversations(df, turns_per_part=4)
    assert {len(row.turn_spans) for row in parts.collect()} == {1, 3, 4}

    expected = {}
    for conv_id, conv in conversations.items():
        turns = [Turn(role or "", text or "") for _, role, text in conv]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        n_chars = len(render_chatml(turns))
        expected[conv_id] = (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            n_chars,
            False,
        )
    assert {row.conv_id: row[1:] for row in digest_chatml(parts).collect()} == expected


def test_empty_table(spark):
    assert digest_chatml(
        format_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
