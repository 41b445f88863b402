"""CSV exports of products, users and user actions. They arrive in the landing folder but have no topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zoneflow.datasets import EXPORT_TYPES
from zoneflow.functions.values import as_integer
from zoneflow.operators.records import csv_rows
from zoneflow.sources.landing import LandingFolder

FILE_NAME_PATTERNS = {
    "products": r"products[^/]*\.csv",
    "users": r"users[^/]*\.csv",
    "user_actions": r"logs\.csv",
}


def read_export(landing: LandingFolder, dataset: str) -> DataFrame:
    """Recursively read all files of an export as input for the dataset's cleansing step."""
    folder = landing.routed_to(dataset)
    column_types = EXPORT_TYPES[dataset]
    df = csv_rows(
        folder.records(folder.files(rf"(?:.*/)?{FILE_NAME_PATTERNS[dataset]}")),
        column_types,
    )
    id_columns = {
        name: as_integer(col(name))
        for name, data_type in column_types.items()
        if data_type == "bigint"
    }
    return df.withColumns(id_columns).drop("path")
