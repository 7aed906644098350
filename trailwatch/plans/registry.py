"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trailwatch.plans import (
    alerting,
    behaviour,
    briefings,
    context,
    dashboards,
    detections,
    events,
    hunts,
    storage,
    streams,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    events,
    storage,
    detections,
    alerting,
    streams,
    hunts,
    dashboards,
    context,
    behaviour,
    briefings,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
