"""The landing folder, where upstream systems drop arbitrarily named CSV, JSON and text files."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_replace

from zoneflow.operators import records, routing
from zoneflow.scratch import store
from zoneflow.sources.file_parts import read_parts
from zoneflow.sources.listing import list_files, stat_files
from zoneflow.sources.paths import LakePath

log = logging.getLogger(__name__)

# The columns that identify a version of a file.
VERSION_COLUMNS = ("path", "modified_at", "length")


@dataclass(frozen=True)
class LandingFolder:
    """Lists landing files and reads their records.

    A *files* DataFrame has the ``VERSION_COLUMNS`` (with ``path`` relative to the root) plus ``location``, ``format``
    and ``topic``. It holds only listing metadata and can be freely filtered and joined. Only the files passed to
    ``records`` are opened, and those larger than ``part_bytes`` are split into parts and read in parallel.
    """

    root: LakePath
    routes: routing.Routes = routing.ROUTES
    part_bytes: int = 8 << 20
    # Whether file locations are paths escaped with ``safe_location``.
    escaped: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def routed_to(self, topic: str) -> "LandingFolder":
        """Return a copy that routes every file to ``topic``, regardless of its path."""
        return replace(self, routes=(("", topic),))

    def files(self, pattern: str = ".*", deep: bool = True) -> DataFrame:
        """List the current files whose path fully matches ``pattern``, recursively if ``deep`` is set."""
        if not self.root.exists():
            log.warning("The folder %s does not exist.", self.root)
        return self._routed(list_files(self.root, deep)).filter(matches(pattern))

    def named_files(self, paths_df: DataFrame) -> DataFrame:
        """Look up files by the relative paths in the ``path`` column. Missing files have a null length."""
        location = safe_location(col("path")) if self.escaped else col("path")
        return self._routed(
            stat_files(
                self.root,
                paths_df.select(location.alias("location")).dropna().distinct(),
            )
        )

    def records(self, files_df: DataFrame) -> DataFrame:
        """Read the records of the given files, skipping files that are not routed to a topic."""
        is_large_json = (col("format") == "json") & (col("length") > self.part_bytes)
        records_df = records.split_into_records(
            self._parts(files_df.filter(~is_large_json))
        )
        if files_df.filter(is_large_json).isEmpty():
            return records_df
        # A JSON array can only be checked for completeness after all of its parts have been parsed.
        elements_df = store(
            records.split_into_records(self._parts(files_df.filter(is_large_json))),
            "array-elements",
        )
        return records_df.unionByName(records.reject_unreadable_files(elements_df))

    def headers(self, files_df: DataFrame) -> DataFrame:
        """Return ``(path, topic, header)`` for each routed CSV file. The header is null if a file has no records."""
        return records.headers(
            self._parts(files_df.filter("format = 'csv'"), only_first=True)
        )

    def _parts(self, files_df: DataFrame, only_first: bool = False) -> DataFrame:
        return self._routed(
            read_parts(
                self.root,
                files_df.filter("topic IS NOT NULL"),
                self.part_bytes,
                only_first,
            )
        )

    def _routed(self, df: DataFrame) -> DataFrame:
        path = (
            expr("replace(replace(location, '%-'), '%25', '%')")
            if self.escaped
            else col("location")
        )
        return routing.route(df.withColumn("path", path), self.routes)


def matches(pattern: str) -> Column:
    """Return a predicate that is true where ``path`` fully matches a regular expression."""
    return col("path").rlike(rf"(?s)\A(?:{pattern})\z")


def safe_location(path: Column) -> Column:
    """Escape ``..``, ``.`` and empty path segments with a prefix to prevent path traversal."""
    return regexp_replace(
        F.replace(path, lit("%"), lit("%25")), r"(?<![^/])(?=\.{0,2}(?:/|\z))", "%-"
    )
