"""Tests that streaming jobs keep tables up to date and replay micro-batches idempotently."""

import os
from pathlib import Path

import pytest
from orderlake.plans.erasure import erase_from_tables
from orderlake.streaming.job import MAX_BYTES_PER_MICRO_BATCH, StreamJob
from tests.builders import at, batch, line, requests
from tests.comparison import values


@pytest.fixture
def catch_up(landing, lake, tmp_path):
    """Return a function that starts or resumes a job and processes all available landing data."""

    def run(job_factory) -> None:
        job = job_factory(landing.stream(MAX_BYTES_PER_MICRO_BATCH), lake)
        job.catch_up(f"{tmp_path}/checkpoint", state_partitions=2)

    return run


def burst(*indices: int) -> list[str]:
    """Build two order lines per index: one for Ann and one for another customer using her card."""
    return [
        text
        for n in indices
        for text in (line(f"anns{n}"), line(f"other{n}", customer_id=f"c{n}"))
    ]


def test_sweep_callback_runs_while_stream_is_idle(landing, tmp_path):
    Path(landing.path).mkdir()
    job = StreamJob(
        landing.stream(MAX_BYTES_PER_MICRO_BATCH), print, sweep=lambda: query.stop()
    )
    query = job.start(f"{tmp_path}/checkpoint")
    job.watch(query, sweep_seconds=0.1)
    assert not query.isActive
