"""File formats for data lake tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

# The fixed schema of Spark's ``binaryFile`` data source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
KEEP_NULLS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options needed to round-trip text losslessly."""

    source: str
    extension: str
    options: Mapping[str, str] = field(default_factory=dict)

    needs_renaming: ClassVar[bool] = False

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        return spark.read.format(self.source).options(**self.options).schema(schema)

    def writer(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        return (
            df.write.format(self.source)
            .options(**self.options)
            .partitionBy(*partition_by)
        )

    def final_name(self, file_name: str) -> str:
        """Return an output file's final name, correcting the extension if Spark's writer uses a different one."""
        return file_name


@dataclass(frozen=True)
class JsonArrayFormat(FileFormat):
    """One JSON array per file. The files are not splittable, so large partitions are written as multiple files."""

    max_file_bytes: int = 64 << 20

    needs_renaming = True

    def writer(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        data_columns = [name for name in df.columns if name not in partition_by]
        json_df = df.select(
            *partition_by,
            spark_partition_id().alias("task"),
            to_json(struct(*data_columns), KEEP_NULLS).alias("object"),
        )
        # Order by the JSON text so that file assignment is deterministic across task retries.
        cumulative_window = (
            Window.partitionBy(*partition_by, "task")
            .orderBy("object")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        file_number = floor(
            F.sum(octet_length("object")).over(cumulative_window) / self.max_file_bytes
        )
        json_array = concat(
            lit("[\n"), array_join(collect_list("object"), ",\n"), lit("\n]")
        )
        files_df = (
            json_df.withColumn("file", file_number)
            .groupBy(*partition_by, "task", "file")
            .agg(json_array.alias("value"))
            .select(*partition_by, "value")
        )
        return (
            files_df.write.format("text")
            .options(**self.options, maxRecordsPerFile=1)
            .partitionBy(*partition_by)
        )

    def final_name(self, file_name: str) -> str:
        return (
            f"{file_name.removesuffix('txt')}{self.extension}"
            if file_name.endswith(".txt")
            else file_name
        )


PARQUET = FileFormat("parquet", "parquet")
TEXT_LINES = FileFormat("text", "txt")
JSON_ARRAYS = JsonArrayFormat("json", "json", {"multiLine": "true", "mode": "FAILFAST"})
CSV = FileFormat(
    "csv",
    "csv",
    {
        "header": "true",
        # Fail the read if the header does not match the schema, rather than misaligning the columns.
        "enforceSchema": "false",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
