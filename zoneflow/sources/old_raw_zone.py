"""The raw zone layout written by the legacy consumer: ``<dataset>/<day>/<file>``, each file with its own header."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from zoneflow.datasets import ADS, LOGS, TRANSACTIONS
from zoneflow.operators import records
from zoneflow.sources.landing import LandingFolder
from zoneflow.sources.paths import LakePath
from zoneflow.sources.raw_zone import VISIBLE_NAME_PATTERN

CSV_FEEDS = (TRANSACTIONS, ADS, LOGS)
# Matches data files at any depth, because a date partition value may be empty or contain slashes.
DATA_FILE_PATTERN = "|".join(
    rf"(?:{datasets})/(?:.*/)?{VISIBLE_NAME_PATTERN}\.{extension}"
    for datasets, extension in (
        ("transactions|ads|logs", "csv"),
        ("social_logs", "json"),
        ("logs", "txt"),
    )
)


@dataclass(frozen=True)
class OldRawZone:
    """Read-only access to a legacy raw zone."""

    root: LakePath
    escaped: bool = False

    @property
    def folder(self) -> LandingFolder:
        # The top-level directory identifies the dataset, so bypass the routing rules.
        return LandingFolder(self.root, escaped=self.escaped).routed_to("raw")

    def csv_records(self) -> DataFrame:
        """Read the CSV files directly under each date partition as ``(path, dataset, dt)`` plus all CSV feed columns.

        A column is null unless it belongs to the record's dataset and appears in the file's header.
        Extra fields are dropped. Unreadable data is logged and skipped.
        """
        files_df = self.folder.files(
            rf"(?:{'|'.join(feed.dataset for feed in CSV_FEEDS)})/[^/]*/{VISIBLE_NAME_PATTERN}\.csv"
        )
        datasets_by_column = {}
        for feed in CSV_FEEDS:
            for name in feed.raw_types:
                datasets_by_column.setdefault(name, []).append(feed.dataset)
        df = with_dataset_and_day(
            records.csv_rows(
                records.accept_recoverable_records(self.folder.records(files_df)),
                datasets_by_column,
            )
        )
        feed_columns = (
            when(col("dataset").isin(datasets), col(name)).alias(name)
            for name, datasets in datasets_by_column.items()
        )
        return df.select("path", "dataset", "dt", *feed_columns)


def with_dataset_and_day(df: DataFrame) -> DataFrame:
    """Add ``dataset`` and ``dt`` columns parsed from ``path``. ``dt`` is null if the path has no date partition."""
    day = nullif(regexp_extract("path", "(?s)/(.*)/", 1), lit(""))
    return df.withColumns({"dataset": substring_index("path", "/", 1), "dt": day})
