"""Byte-level BPE split pattern that matches tiktoken's Unicode letter and number classes.

Each regex engine bundles its own Unicode version. An older engine treats a newly assigned letter as
a symbol, which shifts word boundaries and therefore changes the token ids.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from pairsift.llm.vocabularies import SPLIT_PATTERN

_DEFAULT_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_UNICODE_CLASSES = (r"\p{L}", r"\p{N}")
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class SplitRules:
    """A fallback split pattern and the characters that require it.

    `spelt_out` is the split pattern with its Unicode classes expanded into explicit ranges. It is
    slow, so it is used only for strings containing `disputed` characters, which ``regex`` and
    tiktoken classify differently.
    """

    spelt_out: str
    disputed: str

    def patterns_for(self, strings: pa.StringArray) -> list[regex.Pattern]:
        """Return a pattern for each string that splits it the same way as tiktoken."""
        patterns = [_DEFAULT_SPLIT_REGEX] * len(strings)
        if self.disputed:
            needs_fallback = pc.match_substring_regex(strings, f"[{self.disputed}]")
            for index in pc.indices_nonzero(needs_fallback).to_pylist():
                patterns[index] = regex.compile(self.spelt_out, regex.VERSION1)
        return patterns


@cache
def split_rules() -> SplitRules:
    """Build the split rules by comparing Unicode class membership in tiktoken and ``regex``."""
    expanded_pattern = SPLIT_PATTERN
    mismatched_ranges = ""
    for char_class in _UNICODE_CLASSES:
        tiktoken_mask = _code_point_mask(_tiktoken_filter(char_class))
        regex_mask = _code_point_mask(partial(regex.sub, f"[^{char_class}]+", ""))
        expanded_pattern = expanded_pattern.replace(
            char_class, f"[{_ranges(tiktoken_mask)}]"
        )
        mismatched_ranges += _ranges(tiktoken_mask != regex_mask)
    return SplitRules(expanded_pattern, mismatched_ranges)


def _tiktoken_filter(pattern: str) -> Callable[[str], str]:
    """Return a function that keeps only the text that tiktoken matches with `pattern`.

    An encoding skips unmatched text, so an encode/decode round trip leaves only the matches.
    """
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.decode(encoding.encode_ordinary(text))


def _code_point_mask(filter_fn: Callable[[str], str]) -> np.ndarray:
    """Return a boolean mask of the code points that `filter_fn` retains."""
    is_member = np.zeros(sys.maxunicode + 1, bool)
    for start in range(0, len(is_member), len(_SURROGATES)):
        if start not in _SURROGATES:
            code_points = np.arange(start, start + len(_SURROGATES), dtype="<u4")
            matched = filter_fn(code_points.tobytes().decode("utf-32-le"))
            is_member[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = True
    return is_member


def _ranges(is_member: np.ndarray) -> str:
    bounds = np.flatnonzero(np.diff(is_member, prepend=False, append=False)).reshape(
        -1, 2
    )
    return "".join(f"{chr(start)}-{chr(end - 1)}" for start, end in bounds.tolist())
