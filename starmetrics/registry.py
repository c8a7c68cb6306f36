"""Registry of the library's named jobs: functions ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from typing import Callable

JOBS: dict[str, Callable] = {}


def job(fn: Callable) -> Callable:
    """Register ``fn`` as a named job under its function name."""
    JOBS[fn.__name__] = fn
    return fn
