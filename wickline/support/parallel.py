"""Concurrent execution of independent Spark actions to make use of idle cores."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], Any]) -> Iterator[None]:
    """Run ``action`` concurrently with the block. Wait for both, and raise if either fails."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
    future.result()
