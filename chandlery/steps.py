"""Helpers for retrying job steps and running them concurrently."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Retry:
    """Retries a failed step after each delay in `waits`, in seconds. The step must be idempotent."""

    waits: tuple[float, ...] = (1.0, 2.0)
    sleep: Callable[[float], None] = time.sleep

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        """Return the result of the first successful attempt, or raise the last attempt's error."""
        for delay in self.waits:
            try:
                return step()
            except Exception as error:
                log.warning("%s failed, trying again in %g s: %s", name, delay, error)
                self.sleep(delay)
        return step()


DEFAULT_RETRY = Retry()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that one step's straggler tasks don't leave the cluster idle.

    Waits for all steps to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
