"""Run pipeline steps sequentially, with retries and timeouts."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderlake.errors import DataError

logger = logging.getLogger(__name__)

_CANCEL_INTERVAL_SECONDS = 0.5


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count, delay between attempts and per-attempt timeout for a step."""

    retries: int = 2
    pause_seconds: float = 180
    timeout_seconds: float | None = None

    def run(self, spark: SparkSession, name: str, step: Callable[[], object]) -> None:
        """Run a step with retries. A ``DataError`` is deterministic, so it is never retried."""
        for retries_left in reversed(range(self.retries + 1)):
            try:
                with _time_limit(spark, self.timeout_seconds):
                    step()
                return
            except Exception as error:
                if isinstance(error, DataError) or not retries_left:
                    raise
                logger.warning("step %s failed, retrying: %s", name, error)
                time.sleep(self.pause_seconds)


DEFAULT_RETRY = RetryPolicy()


def run_steps(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], object]],
    retry: RetryPolicy,
    until: str | None = None,
    **enabled: bool,
) -> None:
    """Run the steps in order, stopping on failure or after the step named ``until``.

    Steps set to false in ``enabled`` are skipped.
    """
    steps = {name: step for name, step in steps.items() if enabled.get(name, True)}
    if until is not None and until not in steps:
        raise ValueError(f"no step {until!r}; the steps are {', '.join(steps)}")
    for name, step in steps.items():
        retry.run(spark, name, step)
        if name == until:
            return


@contextmanager
def _time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the Spark jobs submitted by this thread once the timeout expires."""
    sc = spark.sparkContext
    tag = f"orderlake-step-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # The timeout may expire between two jobs, so cancelling once is not enough.
        while not finished.wait(
            _CANCEL_INTERVAL_SECONDS if timed_out.is_set() else seconds
        ):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(
                f"the step took more than {seconds:g} seconds"
            ) from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)
