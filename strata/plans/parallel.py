"""Submit independent Spark jobs side by side.

Jobs of one pipeline that share no table (six ride feeds, four topics) are
started from parallel threads, so their stages share the cluster instead of
queueing one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")


def each(fn: Callable[[T], R], items: Iterable[T], workers: int = 6) -> list[R]:
    """``[fn(x) for x in items]`` with the calls running concurrently; results
    keep the input order and the first failure is raised."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return [f.result() for f in [pool.submit(fn, x) for x in items]]
