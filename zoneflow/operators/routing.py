"""Routing of landing files to topics, based on their path relative to the landing directory."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, substring_index, when

FORMATS = ("csv", "json", "txt")
# (path substring, topic) pairs. Matching is case-sensitive and the first match wins.
ROUTES = (
    ("transactions", "transactions"),
    ("social_posts", "social_posts"),
    ("ads", "ads"),
    ("server_logs", "logs"),
)

Routes = tuple[tuple[str, str], ...]


def format_of(path: Column) -> Column:
    """Return the file format (``csv``, ``json`` or ``txt``), or null for an unsupported extension."""
    return when(_is_ingested(path), substring_index(path, ".", -1))


def topic_of(path: Column, routes: Routes = ROUTES) -> Column:
    """Return the topic for an ingested file, or null if no route matches."""
    return when(
        _is_ingested(path),
        coalesce(
            *(when(path.contains(substring), topic) for substring, topic in routes)
        ),
    )


def _is_ingested(path: Column) -> Column:
    return path.rlike(rf"\.(?:{'|'.join(FORMATS)})\z")


def route(files: DataFrame, routes: Routes = ROUTES) -> DataFrame:
    """Add ``format`` and ``topic`` columns derived from ``path``."""
    return files.withColumns(_route_columns(routes))


@cache
def _route_columns(routes: Routes) -> dict[str, Column]:
    path = col("path")
    return {"format": format_of(path), "topic": topic_of(path, routes)}


def routing_plan(files: DataFrame, routes: Routes = ROUTES) -> DataFrame:
    """Classify each path as routed, unrouted or ignored, and flag whether the backfill includes it."""
    is_routed = col("topic").isNotNull()
    status = (
        when(is_routed, "routed")
        .when(col("format").isNotNull(), "unrouted")
        .otherwise("ignored")
    )
    return route(files, routes).withColumns(
        {"status": status, "in_backfill": is_routed & ~col("path").contains("/")}
    )
