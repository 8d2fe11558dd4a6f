"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from aftergale.queries import (
    cleaning,
    excess,
    exposure,
    ingest,
    linkage,
    maps,
    models,
    mortality,
    panels,
    quality,
    records,
    temperature,
    updates,
)

Query = Callable[..., DataFrame]

TOPICS = (
    ingest,
    quality,
    linkage,
    cleaning,
    records,
    exposure,
    mortality,
    temperature,
    panels,
    maps,
    excess,
    models,
    updates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules by name, in study workflow order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
