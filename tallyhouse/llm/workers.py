"""Memory management for Python workers, which Spark reuses across an application's tasks.

Worker memory adds to the executor's footprint. Without cleanup, a worker would retain the caches
of every operator it has run, along with the peak memory allocated by any of their tasks.
"""

import ctypes
import functools
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa

_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)
_caches = []
_last_operator = None


def worker_cache(build: Callable) -> Callable:
    """Cache the latest result of ``build`` until the worker switches to another operator."""
    _caches.append(functools.lru_cache(maxsize=1)(build))
    return _caches[-1]


@contextmanager
def working_for(operator: str) -> Iterator[None]:
    """Clear worker caches on entry if the operator changed, and release freed memory on exit."""
    global _last_operator
    if operator != _last_operator:
        _last_operator = operator
        for cache in _caches:
            cache.cache_clear()
    try:
        yield
    finally:
        release_freed_memory()


def release_freed_memory() -> None:
    """Release freed memory to the OS, since Arrow and NumPy cannot reuse each other's."""
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(ctypes.c_size_t(0))
