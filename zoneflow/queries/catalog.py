"""Registry of queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from zoneflow.queries import (
    ads,
    cleansing,
    estimates,
    landing,
    models,
    publishing,
    quality,
    reports,
    sales,
    site,
    social,
    streams,
    zones,
)

_MODULES = (
    publishing,
    landing,
    cleansing,
    zones,
    reports,
    streams,
    quality,
    sales,
    ads,
    site,
    social,
    estimates,
    models,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
