"""Fault injection for simulating a job crash at a chosen point."""

from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def crash_in(owner, method, call=1, after=False):
    """Make the nth call to a method raise, before or after it runs, and assert that the error propagates."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="simulated crash"
    ):
        monkeypatch.setattr(owner, method, inject_failure)
        yield
