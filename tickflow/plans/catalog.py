"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickflow.plans import (
    anomalies,
    candles,
    indicators,
    ingestion,
    live,
    metadata,
    models,
    quality,
    serving,
    social,
    trading,
)

Query = Callable[..., DataFrame]

_MODULES = (
    ingestion,
    live,
    candles,
    serving,
    anomalies,
    indicators,
    trading,
    quality,
    metadata,
    social,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

MODELS = {
    name: query
    for name, query in QUERIES.items()
    if query.__module__ == models.__name__
}
