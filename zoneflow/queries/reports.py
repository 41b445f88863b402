"""Queries for the three top-10 reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators.joins import union_by_name
from zoneflow.operators.reports import (
    ADS_PERFORMANCE,
    LOGS_SUMMARY,
    REPORTS,
    TOP_PRODUCTS,
    Report,
    weekly_rankings,
)
from zoneflow.plans.lake import Lake, run_pipeline
from zoneflow.plans.report import export_reports, read_documents, run_report
from zoneflow.queries import sql
from zoneflow.queries.inputs import cleansed, landing_folder, new_lake
from zoneflow.session import run_in_parallel


def _prepare_lake_for_reports(
    spark: SparkSession,
    snapshot_dir: str,
    *reports: Report,
    file_format: str = "parquet",
) -> Lake:
    lake = new_lake(spark, file_format)
    tables = {
        report.dataset: cleansed(spark, snapshot_dir, report.dataset)
        for report in reports
    }
    run_in_parallel(
        spark,
        [partial(lake.cleansed.replace, dataset, df) for dataset, df in tables.items()],
    )
    return lake


def top_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top 10 products by transaction count from the stored cleansed table."""
    return run_report(
        TOP_PRODUCTS,
        _prepare_lake_for_reports(spark, snapshot_dir, TOP_PRODUCTS).cleansed,
    )


TOP_PRODUCTS_SQL = f"SELECT * FROM {sql.ranking('top-products', sql.transactions())}"


def ads_performance(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top 10 ad names by mean click-through rate from the stored cleansed table."""
    return run_report(
        ADS_PERFORMANCE,
        _prepare_lake_for_reports(spark, snapshot_dir, ADS_PERFORMANCE).cleansed,
    )


ADS_PERFORMANCE_SQL = (
    f"SELECT * FROM {sql.ranking('ads-performance', sql.cleansed_ads())}"
)


def logs_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the 10 users with the highest mean response time from the stored cleansed table."""
    return run_report(
        LOGS_SUMMARY,
        _prepare_lake_for_reports(spark, snapshot_dir, LOGS_SUMMARY).cleansed,
    )


LOGS_SUMMARY_SQL = f"SELECT * FROM {sql.ranking('logs-summary', sql.logs())}"


def export_reports_json(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Export the three reports as JSON and read their records back in order."""
    lake = _prepare_lake_for_reports(spark, snapshot_dir, *REPORTS)
    export_reports(lake.cleansed, lake.reports)
    return read_documents(lake.reports)


def reports_from_csv_zone(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the three reports on a cleansed zone stored as CSV with headers, for consumers without Parquet support."""
    zone = _prepare_lake_for_reports(
        spark, snapshot_dir, *REPORTS, file_format="csv"
    ).cleansed
    return union_by_name(
        report.as_lines(run_report(report, zone)) for report in REPORTS
    )


REPORTS_FROM_CSV_ZONE_SQL = sql.report_lines(
    sql.transactions(), sql.cleansed_ads(), sql.logs()
)


def files_to_reports(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the pipeline end to end on the landing files and return the three reports."""
    lake = new_lake(spark)
    run_pipeline(landing_folder(spark, snapshot_dir), lake)
    return read_documents(lake.reports).drop("record")


_PUBLISHED = f"(SELECT topic, record AS value FROM {sql.file_records()})"
FILES_TO_REPORTS_SQL = (
    f"WITH published AS MATERIALIZED {_PUBLISHED} "
    + sql.report_lines(
        sql.transactions(sql.landed_records("transactions", "published")),
        sql.cleansed_ads(sql.landed_records("ads", "published")),
        sql.logs(sql.landed_records("logs", "published")),
    )
)


def weekly_reports(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the three reports per week to track ranking changes."""
    return weekly_rankings(
        {
            report.dataset: cleansed(spark, snapshot_dir, report.dataset)
            for report in REPORTS
        }
    )


WEEKLY_REPORTS_SQL = sql.report_lines(
    *(
        f"(SELECT *, date_trunc('week', {date_expr})::DATE AS week FROM {relation} WHERE week IS NOT NULL)"
        for relation, date_expr in (
            (sql.transactions(), "date"),
            (sql.cleansed_ads(), "date"),
            (sql.logs(), sql.date("date")),
        )
    ),
    per="week",
)
