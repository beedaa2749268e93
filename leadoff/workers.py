"""Reduce Python worker overhead when model fitting runs thousands of short tasks."""

import gc
from functools import cache


@cache
def freeze_loaded_objects() -> None:
    """Exclude already loaded objects from garbage collection, once per worker process.

    Workers run GC after every task, and traversing numpy, pandas and Arrow objects takes as long
    as a short task. Frozen objects are still freed by reference counting.
    """
    gc.collect()
    gc.freeze()
