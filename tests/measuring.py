"""Helper for measuring peak memory usage in tests."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable


def measure_peak_memory[T](func: Callable[[], T]) -> tuple[T, int]:
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
