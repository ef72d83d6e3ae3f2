"""ChatML rendering and parsing, with escaping to prevent control token injection."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>"

_TO_ESCAPE = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


def escape(text: str) -> str:
    """Insert a backslash between ``<`` and ``|``, even if backslashes already separate them."""
    return _TO_ESCAPE.sub(r"<\\", text) if "<" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def render_chatml(turns: Sequence[Turn]) -> str:
    return "".join(
        f"{START}{quote(role)}\n{escape(text)}{END}\n" for role, text in turns
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of :func:`render_chatml` back into turns."""
    parts = (
        part.removesuffix(f"{END}\n").partition("\n")
        for part in formatted.split(START)[1:]
    )
    return [Turn(unquote(role), unescape(text)) for role, _, text in parts]
