"""Fault injection that simulates a node failure at a chosen step of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from civic_metrics.sinks.tables import StoredTable


@contextmanager
def crash_at(step: str, table: str, after: bool = False) -> Iterator[None]:
    """Inject a crash just before (or `after`) the table's `step` (stage or commit) and expect the block to raise."""
    original_method = getattr(StoredTable, step)

    def inject_crash(self: StoredTable, *args):
        if not self.path.endswith(f"/{table}"):
            return original_method(self, *args)
        if after:
            original_method(self, *args)
        raise RuntimeError("simulated crash")

    with mock.patch.object(StoredTable, step, inject_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
