"""Submitting independent Spark jobs side by side, so that small ones don't leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *calls: Callable[[], Any]) -> list[Any]:
    """Run the calls at the same time and return their results in order.

    All calls end before the first failure is raised, so none is still writing when a retry begins.
    """
    with ThreadPoolExecutor(max(len(calls), 1)) as pool:
        targets = (inheritable_thread_target(spark)(call) for call in calls)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def once(method: Callable) -> Callable:
    """Keep a method's result per object and arguments; threads that ask together share one call."""

    @wraps(method)
    def remembered(self, *arguments):
        slots = vars(self).setdefault("_once", {})
        slot = slots.setdefault((method.__name__, arguments), {"lock": Lock()})
        with slot["lock"]:
            if "result" not in slot:
                slot["result"] = method(self, *arguments)
            return slot["result"]

    return remembered
