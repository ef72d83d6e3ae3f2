"""Per-field and per-section token counts that sum to the document total.

Encoding each section separately would produce different tokens from those a model sees. Instead,
each document is encoded once and the tokens' character spans are joined to the section spans.
"""

from collections.abc import Sequence
from enum import Enum
from functools import cached_property
from itertools import pairwise

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    greatest,
    length,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from pairsift.functions.columns import quote_identifier
from pairsift.llm.documents import text_of
from pairsift.llm.vocabularies import SPLIT_PATTERN
from pairsift.llm.workers import apply_per_text

_OUTPUT_SCHEMA = (
    "n_tokens long, n_unassigned long, section_tokens "
    "array<struct<name: string, start: int, end: int, n_tokens: long, n_crossing: long>>"
)

# Very long whitespace runs overflow tiktoken's stack unless they are at the end of its input.
_LONG_RUN = 100_000
_LONG_SPACE = regex.compile(rf"(?<!\s)\s{{{_LONG_RUN},}}+(?=\S)")


class AllocationRule(Enum):
    """Strategy for assigning a token that overlaps multiple sections."""

    FIRST = "first"
    LAST = "last"
    # Choose the section containing the most characters of the token. Ties go to the first.
    LARGEST_OVERLAP = "largest overlap"


def count_section_tokens(
    docs: DataFrame,
    ranks: dict[bytes, int],
    rule: AllocationRule = AllocationRule.LARGEST_OVERLAP,
) -> DataFrame:
    """Count tokens per section, adding ``n_tokens``, ``n_unassigned`` and ``section_tokens``.

    The ``sections`` input column lists each section's ``name``, ``start`` and ``end`` (code point
    offsets, end exclusive). Each token is assigned to one overlapping section, or left unassigned
    if there is none. ``n_crossing`` counts a section's tokens that also overlap another section. No
    text is shuffled.

    Sections are returned sorted by start, clipped to the text and trimmed so they do not overlap
    earlier sections. A null start or end defaults to the start or end of the text. Null sections
    are skipped and a null list is treated as empty. Null and empty texts have no tokens. Each row
    is counted independently and in full, regardless of id or length. Empty input returns no rows.
    """
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(_SpanEncoder(ranks))

    def count_tokens(
        text: str, sections: list[dict] | None
    ) -> tuple[int, int, list[tuple]]:
        starts, ends = encoder_broadcast.value.token_spans(text)
        counts = _assign_tokens_to_sections(
            starts, ends, _make_disjoint(sections or [], len(text)), rule
        )
        return len(starts), len(starts) - sum(section[3] for section in counts), counts

    return apply_per_text(
        docs, count_tokens, [text_of(docs), docs["sections"]], _OUTPUT_SCHEMA
    )


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` into ``text`` and add a ``sections`` entry named after each field.

    Nulls are treated as empty strings.
    """
    values = [
        coalesce(df[quote_identifier(name)].cast("string"), lit("")) for name in fields
    ]
    sections, start = [], lit(0)
    for name, value in zip(fields, values, strict=True):
        sections.append(_section(name, start, start + length(value)))
        start = start + length(value) + len(separator)
    text = concat_ws(separator, *values)
    return df.withColumns({"text": text, "sections": array(*sections)})


def add_prose_sections(docs: DataFrame) -> DataFrame:
    """Add a ``sections`` column with ``lead`` (the first sentence), ``body`` and ``last_line``."""
    text = text_of(docs)
    lead_end = length(regexp_extract(text, r"^[^.!?\n]*+[.!?]*+\s*+", 0))
    body_end = greatest(
        lead_end, length(text) - length(substring_index(text, "\n", -1))
    )
    body_end = when(text.contains("\n"), body_end).otherwise(length(text))
    sections = array(
        _section("lead", lit(0), lead_end),
        _section("body", lead_end, body_end),
        _section("last_line", body_end, length(text)),
    )
    return docs.withColumn("sections", sections)


def _section(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


class _SpanEncoder:
    """Tokenizer that returns character spans. Lookup tables are built lazily, once per worker."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own",
            pat_str=rf"\s++$|{SPLIT_PATTERN}",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        sizes[list(self._ranks.values())] = list(map(len, self._ranks))
        return sizes

    def token_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each token.

        A multi-byte character split across tokens is included in each of their spans.
        """
        runs = _LONG_SPACE.finditer(text) if len(text) > _LONG_RUN else ()
        chunks = pairwise([0, *(run.end() - 1 for run in runs), len(text)])
        ids = [
            self._encoding.encode_to_numpy(text[a:b], disallowed_special=())
            for a, b in chunks
        ]
        byte_offsets = np.append(0, np.cumsum(self._token_bytes[np.concatenate(ids)]))
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )


def _make_disjoint(
    sections: list[dict | None], n_chars: int
) -> list[tuple[str, int, int]]:
    disjoint, prev_end = [], 0
    for section in sorted(
        filter(None, sections), key=lambda section: section["start"] or 0
    ):
        start = min(max(section["start"] or 0, prev_end), n_chars)
        end = (
            n_chars
            if section["end"] is None
            else min(max(section["end"], start), n_chars)
        )
        disjoint.append((section["name"], start, end))
        prev_end = end
    return disjoint


def _assign_tokens_to_sections(
    starts: np.ndarray,
    ends: np.ndarray,
    sections: list[tuple[str, int, int]],
    rule: AllocationRule,
) -> list[tuple[str, int, int, int, int]]:
    """Interval-join token spans to sections and return each section with its token counts.

    Both inputs are sorted, so each token overlaps a contiguous range of sections.
    """
    non_empty = np.array(
        [i for i, (_, start, end) in enumerate(sections) if start < end], int
    )
    lows, highs = (
        np.array([sections[i][field] for i in non_empty], int) for field in (1, 2)
    )
    first = np.searchsorted(highs, starts, side="right")
    last = np.searchsorted(lows, ends, side="left") - 1
    assignments = (last if rule is AllocationRule.LAST else first).copy()
    crossing = np.flatnonzero(first < last)
    if rule is AllocationRule.LARGEST_OVERLAP:
        for token in crossing:
            run = slice(first[token], last[token] + 1)
            overlaps = np.minimum(highs[run], ends[token]) - np.maximum(
                lows[run], starts[token]
            )
            assignments[token] += overlaps.argmax()
    n_tokens, n_crossing = (
        np.bincount(non_empty[assignments[tokens]], minlength=len(sections)).tolist()
        for tokens in (first <= last, crossing)
    )
    return [
        (*s, *counts) for s, *counts in zip(sections, n_tokens, n_crossing, strict=True)
    ]
