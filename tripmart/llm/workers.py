"""What a Python worker keeps between the tasks that Spark gives it."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")

_kept: dict[Hashable, object] = {}


def kept(name: Hashable, make: Callable[[], T]) -> T:
    """The object ``name`` of this worker, made at its first use.

    A worker keeps one object only. The next job's models and remembered words replace those of
    the job before, instead of adding to the worker's memory.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def release() -> None:
    """Drop what an earlier job left in this worker."""
    _kept.clear()
