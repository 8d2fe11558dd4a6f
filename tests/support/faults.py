"""Fault injection for simulating a job crash at a specific call."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def crashing(
    owner: object,
    name: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator[None]:
    """Inject an error before (or ``after``) a call matching ``when``; expect the block to raise."""
    original = getattr(owner, name)

    def inject_failure(*args):
        if not when(*args):
            return original(*args)
        if after:
            original(*args)
        raise RuntimeError("simulated stop")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
