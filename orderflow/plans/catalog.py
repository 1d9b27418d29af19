"""Registry of all plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderflow.plans import (
    archives,
    enrichment,
    history,
    learning,
    metrics,
    publishing,
    streams,
    topics,
    upkeep,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        metrics,
        enrichment,
        publishing,
        streams,
        history,
        topics,
        upkeep,
        archives,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
