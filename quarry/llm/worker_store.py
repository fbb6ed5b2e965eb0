"""What a Python worker keeps from one task to the next because it takes longer to build than a small task to run."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_store: dict[Hashable, object] = {}


def kept(name: Hashable, build: Callable[[], T]) -> T:
    """The thing called ``name``, built on first use. Only the last one used is kept, so that other jobs have its memory."""
    if name not in _store:
        release()
        _store[name] = build()
    return _store[name]


def release() -> None:
    """Forget what earlier jobs kept in this worker, before a job that needs the memory for its own data.

    Memory that is free, but that the allocators hold for later use, goes back to the system too: workers outlive
    their jobs, and each would else stay as large as its largest job made it.
    """
    _store.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim is not None:
        trim(0)
