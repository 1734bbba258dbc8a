"""Memory of Python workers.

Spark keeps a worker for the tasks of later stages, next to new ones, so what a task no longer
needs should go back to the system.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch")


def give_back() -> None:
    """Return all memory that is free to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # The GNU C library otherwise holds on to what was freed.
    if hasattr(ctypes.CDLL(None), "malloc_trim"):
        ctypes.CDLL(None).malloc_trim(0)


def each_batch(convert: Callable[[Batch], pa.Array], batches: Iterator[Batch]) -> Iterator[pa.Array]:
    """``convert`` applied to every batch of a task, whose memory is given back at the end."""
    try:
        for batch in batches:
            yield convert(batch)
            del batch
    finally:
        give_back()
