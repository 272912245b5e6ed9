"""Submitting independent Spark jobs together.

Spark runs jobs submitted from several driver threads at the same time, so
small independent jobs (one per lookup folder, one per report) share the
cluster's slots instead of queueing one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_together(*actions: Callable[[], Any], max_workers: int = 8) -> list[Any]:
    """Run the actions on driver threads; return results in order, re-raising the first error."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
