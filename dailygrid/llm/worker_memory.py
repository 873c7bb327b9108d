"""What a Python worker remembers between tasks: one thing at a time.

Spark uses workers again for later stages. Whatever an earlier stage remembered is dropped as soon as
another one remembers something, or forgets on purpose before work that needs the memory.

Allocators keep what was freed. Between batches it goes back to the system, as idle workers share an
executor's memory with the JVM.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_held: dict[Hashable, Any] = {}


def remembered(key: Hashable, make: Callable[[], Any]) -> Any:
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def forget() -> None:
    _held.clear()


def give_back() -> None:
    """Return freed memory to the system, where its allocators can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)
