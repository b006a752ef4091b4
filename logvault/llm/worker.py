"""Objects that live as long as a Python worker, across its tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType


def per_worker(name: str, make: Callable[[], object]) -> object:
    """The object called ``name`` in this process, made by the first task that asks.

    Functions travel to workers by value, so their own globals end with each task.
    """
    kept = sys.modules.setdefault("logvault_worker_objects", ModuleType("logvault_worker_objects"))
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)
