"""What a Python worker keeps from one task to the next.

Spark uses a worker again for the tasks of other stages, so what one kind of work keeps would
lie beside the data of the next.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_KEPT: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for ``key``; it is called again only if other work came in between."""
    if key not in _KEPT:
        let_go()
        _KEPT[key] = make()
    return _KEPT[key]


def let_go() -> None:
    """Free what earlier tasks kept, for work that needs the room."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()  # what was kept may refer to itself
        pa.default_memory_pool().release_unused()
