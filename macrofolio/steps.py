"""Helpers for running job steps concurrently or with retries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from macrofolio.errors import InvalidInputError

log = logging.getLogger(__name__)

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Waits for all steps to finish, then raises the first exception in step order, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def with_retries(step: Callable[[], T], retries: int, delay_seconds: float) -> T:
    """Run an idempotent step, retrying up to ``retries`` times on failure.

    :class:`InvalidInputError` is raised immediately, since a retry would fail the same way.
    """
    for attempt in range(1, retries + 1):
        try:
            return step()
        except InvalidInputError:
            raise
        except Exception as error:
            log.warning(
                "retry %d of %d in %g s after: %s",
                attempt,
                retries,
                delay_seconds,
                error,
            )
            time.sleep(delay_seconds)
    return step()
