"""Fault injection for simulating a job failure at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class Stop(Exception):
    """A simulated application crash."""


@contextmanager
def stopping_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a method to raise :class:`Stop` just before call number `call`, or just `after` it."""
    original_method = getattr(owner, name)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if next(call_counter) != call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise Stop

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_fault)
        yield
