"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import (
    make_raw_transactions,
    collect_rows,
    make_transaction,
    write_files,
)
from zoneflow.datasets import TRANSACTIONS
from zoneflow.operators import messages, records
from zoneflow.operators.joins import lookup_join
from zoneflow.operators.reports import TOP_PRODUCTS
from zoneflow.plans import cleanse, publish, report
from zoneflow.queries import inputs, quality, reports
from zoneflow.sources.file_parts import read_parts


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("dataset", cleanse.CLEANERS)
def test_cleaner_partially_aggregates_before_single_shuffle(spark, sample_dir, dataset):
    _, before_shuffle = get_executed_plan(
        inputs.cleansed(spark, sample_dir, dataset)
    ).split("Exchange ")
    assert "Aggregate" in before_shuffle and "Python" not in before_shuffle


def test_report_prunes_columns_and_avoids_full_sort(spark, lake):
    cleanse.overwrite_if_nonempty(
        make_raw_transactions(spark, make_transaction("a")),
        lake.cleansed,
        "transactions",
    )
    plan = get_executed_plan(report.run_report(TOP_PRODUCTS, lake.cleansed))
    assert "ReadSchema: struct<product_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange ") == 1


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir):
    assert (
        len(
            re.findall(
                "WindowGroupLimit .* Partial",
                get_executed_plan(reports.weekly_reports(spark, sample_dir)),
            )
        )
        == 3
    )


def test_logs_are_cleansed_in_separate_stage_before_orphan_check(spark, sample_dir):
    above_cleansed_logs = get_executed_plan(
        quality.orphan_references(spark, sample_dir)
    ).partition("response_time")[0]
    assert "Exchange" in above_cleansed_logs.rpartition("FileScan")[2]


def test_messages_are_parsed_once_and_topic_filter_is_pushed_down(spark, sample_dir):
    decoded_df = messages.decode_feed(inputs.messages(spark, sample_dir), TRANSACTIONS)
    plan = get_executed_plan(cleanse.CLEANERS["transactions"](decoded_df))
    assert plan.count("from_json") == 1
    assert "EqualTo(topic,transactions)" in plan


def test_building_messages_shuffles_only_file_listing_and_parses_without_python(
    landing,
):
    write_files(landing.root, {"ads.csv": "a\n1\n"})
    after_read, _ = get_executed_plan(
        records.as_messages(landing.records(landing.files()))
    ).split("MapInArrow")
    assert "Exchange" not in after_read and "Python" not in after_read


def test_only_new_and_routed_files_are_opened(landing, lake, monkeypatch):
    write_files(landing.root, {"ads_old.csv": "a\n1\n"})
    publish.publish_changes(landing, lake.topics, lake.manifest)
    write_files(
        landing.root, {"ads_new.csv": "a\n1\n", "backup.tar": "x", "products.csv": "x"}
    )
    opened_paths = []

    def spy_read_parts(root, files, *options):
        opened_paths.extend(collect_rows(files, "path"))
        return read_parts(root, files, *options)

    monkeypatch.setattr("zoneflow.sources.landing.read_parts", spy_read_parts)
    publish.publish_changes(landing, lake.topics, lake.manifest)
    assert opened_paths == [("ads_new.csv",)] and lake.topics.read(["ads"]).count() == 2


def test_lookup_join_splits_skewed_partition_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    skewed_df = session.range(150_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) key", "xxhash64(id) x"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
        F.max(col("x") % col("count"))
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)
