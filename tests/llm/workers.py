"""Test helpers that run in Python workers. Imports are minimal to avoid affecting worker state."""

from __future__ import annotations

import gc

import pyarrow as pa

from trailwatch.llm.texts import WordCache


def live_caches(texts: pa.Array) -> list[pa.Array]:
    """Return the number of ``WordCache`` instances in this process, repeated for each text."""
    return [
        pa.repeat(sum(type(obj) is WordCache for obj in gc.get_objects()), len(texts))
    ]
