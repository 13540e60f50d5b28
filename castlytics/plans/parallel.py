"""Running independent Spark jobs side by side.

A job that stores many small tables (figures, extracts, per-table copies)
would otherwise submit one Spark job at a time and leave most executor
cores idle while each small job's last tasks finish.  Submitting the
independent jobs from a few driver threads lets the scheduler overlap
them; each job still runs entirely on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

DEFAULT_THREADS = 8


def run_all(tasks: dict[str, Callable[[], T]], threads: int | None = None) -> dict[str, T]:
    """Run every task, at most ``threads`` at a time; results keep the tasks' order.

    All tasks are waited for; the first failure is then raised.
    """
    if not tasks:
        return {}
    threads = threads or DEFAULT_THREADS
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {name: f.result() for name, f in futures.items()}
