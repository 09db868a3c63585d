"""Limit Python worker memory usage. Workers are reused across tasks, and their allocators retain freed memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_with_memory_release(items: Iterable) -> Iterator:
    """Yield ``items``, calling :func:`release_memory` before each item and after the last."""
    for item in items:
        release_memory()
        yield item
    release_memory()
