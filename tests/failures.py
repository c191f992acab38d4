"""Fault injection for table writes, simulating a cluster failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from orderlake.sources.tables import Table


class InjectedFailure(Exception):
    """A failure deliberately injected by a test."""


@contextmanager
def failing_writes(
    *write_numbers: int, table: str | None = None, after_write: bool = False
) -> Iterator[None]:
    """Fail the given writes, numbered from 1 across all tables, or only for ``table`` if given.

    With ``after_write``, the write is committed before the error is raised to the caller.
    """
    original_write, counter = Table._write, count(1)

    def write_or_fail(self: Table, *args: object) -> dict:
        if table not in (None, self.name) or next(counter) not in write_numbers:
            return original_write(self, *args)
        if after_write:
            original_write(self, *args)
        raise InjectedFailure(self.name)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Table, "_write", write_or_fail)
        yield
