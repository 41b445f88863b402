"""The cleansed zone: typed, deduplicated tables partitioned by date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from zoneflow.datasets import AD_TYPES, TRANSACTION_TYPES, to_schema_ddl
from zoneflow.scratch import scratch_scope, store
from zoneflow.session import create_small_dataframe
from zoneflow.sources.formats import CSV, PARQUET
from zoneflow.sources.paths import LakePath
from zoneflow.sources.table import Table, TextPartitionedTable

FORMATS = {"parquet": PARQUET, "csv": CSV}

SCHEMAS = {
    "transactions": to_schema_ddl({**TRANSACTION_TYPES, "is_incomplete": "boolean"}),
    "ads": to_schema_ddl({**AD_TYPES, "date": "date"}),
    "logs": "date string, response_time double, user_id bigint",
    "social_posts": (
        "post_id string, user_id bigint, content string, hashtags array<string>, mentions array<bigint>, "
        "posted_at timestamp, date date"
    ),
    "user_actions": "log_id string, user_id bigint, action string, acted_at timestamp, date date",
    "products": (
        "id bigint, title string, price double, description string, category string, image string, "
        "rating_rate double, rating_count bigint"
    ),
    "users": (
        "id bigint, email string, username string, firstname string, lastname string, city string, "
        "zipcode string, phone string, customer_unique_id string, revision bigint"
    ),
}
# Master data exports have no date column to partition by.
UNPARTITIONED_DATASETS = ("products", "users")


@dataclass(frozen=True)
class CleansedZone:
    path: LakePath
    # ``parquet`` or ``csv`` (with a header). Posts always use Parquet because CSV does not support array columns.
    file_format: str = "parquet"

    def table(self, dataset: str) -> Table:
        """Return the table for a date-partitioned dataset, for jobs that update individual partitions."""
        table_type = TextPartitionedTable if dataset == "logs" else Table
        file_format = (
            PARQUET if dataset == "social_posts" else FORMATS[self.file_format]
        )
        return table_type(self.path / dataset, SCHEMAS[dataset], "date", file_format)

    def replace(self, dataset: str, df: DataFrame) -> None:
        """Overwrite a dataset. The existing data is preserved if computing ``df`` fails."""
        if dataset in UNPARTITIONED_DATASETS:
            with scratch_scope():
                FORMATS[self.file_format].writer(store(df, dataset)).mode(
                    "overwrite"
                ).save(str(self.path / dataset))
        else:
            self.table(dataset).overwrite(df)

    def has(self, dataset: str) -> bool:
        """Return whether a dataset has been written, even if empty. A failed initial write does not count."""
        dataset_path = self.path / dataset
        return (dataset_path / "_SUCCESS").exists() or bool(dataset_path.children())

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset with its declared schema. Return an empty DataFrame if it has never been written."""
        if dataset not in UNPARTITIONED_DATASETS:
            return self.table(dataset).read()
        if not self.has(dataset):
            return create_small_dataframe(self.path.spark, [], SCHEMAS[dataset])
        schema = StructType.fromDDL(SCHEMAS[dataset])
        return (
            FORMATS[self.file_format]
            .reader(self.path.spark, schema)
            .load((self.path / dataset).literal)
        )
