"""Fault injection for simulating a process that is interrupted mid-run."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest


@contextmanager
def inject_failure(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Patch the function to fail from invocation number `call` onward, and assert that the block raises that error."""
    original = getattr(owner, function)
    call_counter = count(1)

    def call_or_raise(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= call:
            raise InterruptedError("simulated stop")
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, call_or_raise), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
