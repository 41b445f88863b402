"""Cleansing: rebuild the cleansed tables from the raw zone."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, size, zeroifnull

from zoneflow.datasets import FEEDS, USER_ACTIONS
from zoneflow.operators import cleansing
from zoneflow.scratch import scratch_scope
from zoneflow.session import run_in_parallel, create_small_dataframe
from zoneflow.sources.cleansed_zone import CleansedZone
from zoneflow.sources.raw_zone import RawZone

log = logging.getLogger(__name__)

CLEANERS = {
    "transactions": cleansing.clean_transactions,
    "ads": cleansing.clean_ads,
    "logs": cleansing.clean_logs,
    "social_posts": cleansing.clean_social_posts,
    "user_actions": cleansing.clean_user_actions,
    "products": cleansing.clean_products,
    "users": cleansing.clean_users,
}
# Cleansed datasets sourced from the raw zone; the others come from exports.
RAW_FEEDS = {feed.topic: feed for feed in (*FEEDS, USER_ACTIONS)}
REPORT_DATASETS = ("transactions", "ads", "logs")


class RebuildResult(NamedTuple):
    dataset: str
    status: str
    n_raw: int | None = None
    n_cleansed: int | None = None
    n_days: int | None = None


def overwrite_if_nonempty(
    raw_df: DataFrame, cleansed: CleansedZone, dataset: str
) -> bool:
    """Cleanse ``raw_df`` and overwrite the cleansed table. Return whether the table was overwritten.

    Empty input most likely indicates an upstream outage, so it leaves the existing table unchanged.
    This is always a full rebuild, because duplicates of a key may span date partitions.
    """
    if _is_empty_input(raw_df, dataset):
        return False
    cleansed.replace(dataset, CLEANERS[dataset](raw_df))
    return True


@scratch_scope()
def rebuild(
    raw: RawZone,
    cleansed: CleansedZone,
    dataset: str,
    sifted: bool = False,
    written: Observation | None = None,
) -> int:
    """Like ``overwrite_if_nonempty``, but read all raw partitions in a single scan and return the raw row count.

    ``sifted`` enables Bloom filter pre-filtering, which produces the same table and count using one local copy of the
    parsed rows instead of two shuffles.
    If the table is overwritten, the ``written`` observation collects the ``n_cleansed`` and ``n_days`` metrics.
    """
    raw_df = raw.read(RAW_FEEDS[dataset])
    if _is_empty_input(raw_df, dataset):
        return 0
    # Observe in the write tasks, after the last shuffle, so the count is exact even if stages are retried.
    raw_metrics = Observation()
    if sifted:
        counted_df = cleansing.cleanse_with_bloom_filter(dataset, raw_df)
    else:
        counted_df = cleansing.cleanse_with_counts(dataset, raw_df).hint(
            "rebalance", "date"
        )
    cleansed_df = counted_df.observe(raw_metrics, F.sum("n_raw").alias("n_raw")).filter(
        "is_kept"
    )
    table = replace(cleansed.table(dataset), rebalance=False)
    if written is not None:
        n_days = size(collect_set(table.partition_name()))
        cleansed_df = cleansed_df.observe(
            written, count("*").alias("n_cleansed"), n_days.alias("n_days")
        )
    table.overwrite(cleansed_df)
    return raw_metrics.get["n_raw"]


def rebuild_zone(
    raw: RawZone,
    cleansed: CleansedZone,
    datasets: Sequence[str] = REPORT_DATASETS,
    read_back: bool = True,
) -> DataFrame:
    """Rebuild tables in parallel and return one status row per table: written, skipped or failed.

    Callers that read the tables afterwards can disable ``read_back``; rows are then counted during the write.
    """
    spark = raw.path.spark
    results = run_in_parallel(
        spark,
        [
            partial(_try_rebuild, raw, cleansed, dataset, read_back)
            for dataset in datasets
        ],
    )
    return create_small_dataframe(
        spark,
        results,
        "dataset string, status string, n_raw bigint, n_cleansed bigint, n_days bigint",
    )


def failed_datasets(results: DataFrame) -> list[str]:
    return [result.dataset for result in results.collect() if result.status == "failed"]


def _is_empty_input(df: DataFrame, dataset: str) -> bool:
    if is_empty := df.isEmpty():
        log.warning("There are no raw %s; the cleansed table stays as it is.", dataset)
    return is_empty


def _try_rebuild(
    raw: RawZone, cleansed: CleansedZone, dataset: str, read_back: bool
) -> RebuildResult:
    try:
        write_metrics = None if read_back else Observation()
        n_raw = rebuild(raw, cleansed, dataset, written=write_metrics)
        if not n_raw:
            return RebuildResult(dataset, "skipped", n_raw=0)
        if write_metrics is not None:
            return RebuildResult(dataset, "written", n_raw, **write_metrics.get)
        daily_counts = cleansed.read(dataset).groupBy("date").count()
        n_cleansed, n_days = daily_counts.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        return RebuildResult(dataset, "written", n_raw, n_cleansed, n_days)
    except Exception:
        log.exception("Cleansing %s failed; the other datasets go on.", dataset)
        return RebuildResult(dataset, "failed")
