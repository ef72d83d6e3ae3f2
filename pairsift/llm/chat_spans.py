"""Turn span detection in the output of a black-box chat template."""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pairsift.llm.chat_template import Template, Turn


class TurnSpan(NamedTuple):
    """Code point offsets of a turn, with and without its markup. End offsets are exclusive."""

    role: str
    start: int
    text_start: int
    text_end: int
    end: int


class Rendering(NamedTuple):
    formatted: str
    spans: list[TurnSpan]
    rewrites_history: bool


def locate_turns(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Find each turn's span by rendering successive conversation prefixes and diffing the outputs.

    If an output does not start with the previous one, the template rewrites history (for example,
    by hiding earlier reasoning) and prefix offsets do not apply to the final output. Texts are then
    located in the final output directly, and markup between two texts goes to the later turn.
    """
    formatted, spans = "", []
    for count in range(1, len(turns) + 1):
        previous = formatted
        formatted = template(turns[:count])
        if not formatted.startswith(previous):
            return _locate_in_final_output(template, turns)
        start, end = _find_text_span(
            template, turns[:count], count - 1, formatted, len(previous)
        )
        spans.append(
            TurnSpan(turns[count - 1].role, len(previous), start, end, len(formatted))
        )
    return Rendering(formatted, spans, rewrites_history=False)


def _locate_in_final_output(template: Template, turns: Sequence[Turn]) -> Rendering:
    formatted = template(turns)
    spans = []
    prev_end = 0
    for index, turn in enumerate(turns):
        start, end = _find_text_span(template, turns, index, formatted, prev_end)
        spans.append(TurnSpan(turn.role, prev_end, start, end, end))
        prev_end = end
    spans[-1] = spans[-1]._replace(end=len(formatted))
    return Rendering(formatted, spans, rewrites_history=True)


def _find_text_span(
    template: Template,
    turns: Sequence[Turn],
    index: int,
    formatted: str,
    min_start: int,
) -> tuple[int, int]:
    """Locate a turn's text by rendering two probes; the common prefix and suffix are markup."""
    first, second = (
        template(
            [*turns[:index], turns[index]._replace(text=probe), *turns[index + 1 :]]
        )
        for probe in "ab"
    )
    if first == second:
        return min_start, min_start
    start = min(max(_common_prefix_length(first, second), min_start), len(formatted))
    return start, max(
        len(formatted) - _common_prefix_length(first[::-1], second[::-1]), start
    )


def _common_prefix_length(first: str, second: str) -> int:
    return bisect_left(
        range(len(first)), True, key=lambda n: not second.startswith(first[: n + 1])
    )
