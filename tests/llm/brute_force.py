"""Brute-force reference implementations of the LLM operators."""

import re
from collections import Counter

import tiktoken
import xxhash

from pairsift.llm.vocabularies import SPLIT_PATTERN
from tests.llm.samples import Document, sorted_distinct_documents


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def kept_words(docs: list[Document], width: int) -> dict[Document, list[str]]:
    seen, deduplicated = set(), {}
    for doc in sorted_distinct_documents(docs):
        words = split_words(doc[1])
        ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        to_drop = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(width)
        }
        deduplicated[doc] = [word for i, word in enumerate(words) if i not in to_drop]
        seen.update(ngrams)
    return deduplicated


def removed_bytes(
    docs: list[Document], width: int
) -> dict[Document, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc in sorted_distinct_documents(docs):
        text = (doc[1] or "").encode()
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if text[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"x" * width
            seen.add(text[start : start + width])
        spans[doc] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    text_bytes = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del text_bytes[start:end]
    return bytes(text_bytes)


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def least_reachable(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        sum(
            any(counts[g] > 1 for g in ngrams[max(i - 2, 0) : i + 1])
            for i in range(len(words))
        ),
    )


def tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
