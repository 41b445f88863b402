"""Reporting: compute rankings from the cleansed zone and export them as JSON documents for dashboards."""

import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode, substring_index

from zoneflow.functions import json_text
from zoneflow.operators.messages import decode_fields, encode
from zoneflow.operators.ranking import TOP_K
from zoneflow.operators.reports import REPORTS, Report
from zoneflow.session import run_in_parallel
from zoneflow.sources.cleansed_zone import CleansedZone
from zoneflow.sources.paths import LakePath

log = logging.getLogger(__name__)


def run_report(report: Report, cleansed: CleansedZone, k: int = TOP_K) -> DataFrame:
    """Compute a top-``k`` ranking from a cleansed table, reading only the columns that the report needs."""
    if not cleansed.has(report.dataset):
        raise FileNotFoundError(
            f"There are no cleansed {report.dataset} in {cleansed.path}."
        )
    return report.rank(cleansed.read(report.dataset), k)


def write_document(report: Report, ranked_df: DataFrame, folder: LakePath) -> None:
    """Write a ranking to ``<name>.json`` as an array in rank order, with ids as strings to avoid precision loss."""
    record = encode(
        col(report.item).cast("string").alias(report.item),
        col(report.measure).alias(report.json_key),
    )
    rows = sorted(ranked_df.select("rank", record).collect())
    (folder / f"{report.name}.json").write_text(
        "[" + ",\n ".join(text for _, text in rows) + "]\n"
    )


def export_reports(
    cleansed: CleansedZone, folder: LakePath, k: int = TOP_K
) -> list[str]:
    """Export all three reports and return the names of failed ones, whose documents contain an ``error`` instead."""
    results = run_in_parallel(
        folder.spark,
        [
            partial(_try_export_report, report, cleansed, folder, k)
            for report in REPORTS
        ],
    )
    return [report.name for report, succeeded in zip(REPORTS, results) if not succeeded]


def read_documents(folder: LakePath, reports: Sequence[Report] = REPORTS) -> DataFrame:
    """Read the report documents in ``folder`` as ``(report, rank, item, measure, record)`` rows."""
    paths = [folder / f"{report.name}.json" for report in reports]
    documents = folder.spark.read.text(
        [path.literal for path in paths if path.exists()], wholetext=True
    )
    entries = documents.select(
        substring_index("_metadata.file_name", ".", 1).alias("report"),
        posexplode(json_text.split_objects(col("value"))).alias("position", "value"),
    )
    item_cols = [report.item for report in reports]
    measure_cols = [report.json_key for report in reports]
    decoded = decode_fields(
        entries.withColumn("text", col("value")),
        dict.fromkeys(item_cols + measure_cols, "string"),
    )
    return decoded.select(
        "report",
        (col("position") + 1).alias("rank"),
        coalesce(*item_cols).alias("item"),
        coalesce(*measure_cols).cast("double").alias("measure"),
        col("text").alias("record"),
    )


def read_document(report: Report, folder: LakePath) -> DataFrame:
    """Read a ranking written by ``write_document``, restoring the report's column names and types."""
    return read_documents(folder, [report]).select(
        "rank",
        col("item").cast(report.item_type).alias(report.item),
        col("measure").cast(report.measure_type).alias(report.measure),
    )


def _try_export_report(
    report: Report, cleansed: CleansedZone, folder: LakePath, k: int
) -> bool:
    try:
        write_document(report, run_report(report, cleansed, k), folder)
        return True
    except Exception as error:
        log.exception("The report %s failed; the others go on.", report.name)
        (folder / f"{report.name}.json").write_text(
            json.dumps({"error": str(error)}) + "\n"
        )
        return False
