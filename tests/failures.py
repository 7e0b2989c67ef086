"""Fault injection for failing a job at a chosen step."""

from contextlib import contextmanager

import pytest


@contextmanager
def stopping_at(owner, name: str):
    """Patch a function or method to raise, and assert that the block fails with that error."""

    def raise_error(*args, **kwargs):
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(owner, name, raise_error)
        yield
