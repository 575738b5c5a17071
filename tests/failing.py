"""Fault injection helpers for crashing a job at a chosen step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(
    owner: object,
    method: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator[None]:
    """Inject and expect a crash before, or just after, the first call matching ``when``."""
    original = getattr(owner, method)

    def inject_crash(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_crash)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
