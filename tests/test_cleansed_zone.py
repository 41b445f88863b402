import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.helpers import (
    row_counts,
    data_files,
    make_df,
    noting_shuffles,
    make_raw_transactions,
    collect_rows,
    count_rows_read,
    stopping_at,
    make_transaction,
    write_files,
)
from zoneflow.datasets import LOGS, SOCIAL_POSTS, TRANSACTIONS
from zoneflow.operators.cleansing import (
    TRANSACTION_DEDUP_RULE,
    clean_logs,
    clean_transactions,
)
from zoneflow.plans import cleanse, maintain, report
from zoneflow.plans.lake import run_pipeline
from zoneflow.queries.inputs import cleansed
from zoneflow.queries.reports import export_reports_json
from zoneflow.sources.landing import LandingFolder
from zoneflow.sources.table import Table


def test_failure_in_one_dataset_does_not_block_others(spark, lake):
    cleanse.overwrite_if_nonempty(
        make_df(spark, LOGS.raw_types, [{"date": "earlier"}]), lake.cleansed, "logs"
    )
    raw_df = make_raw_transactions(
        spark, make_transaction("a"), make_transaction("a"), make_transaction("b", "?")
    )
    lake.raw.table(TRANSACTIONS).append(raw_df)
    # Simulate a corrupt gzip file.
    write_files(lake.raw.path, {"logs/dt=2024-03-01/logs.csv.gz": b"date,content\n"})
    assert collect_rows(cleanse.rebuild_zone(lake.raw, lake.cleansed)) == [
        ("transactions", "written", 3, 1, 1),
        ("ads", "skipped", 0, None, None),
        ("logs", "failed", None, None, None),
    ]
    assert collect_rows(lake.cleansed.read("logs"), "date") == [("earlier",)]


def test_write_time_row_counts_match_read_back_counts(spark, lake):
    days = ["2024-03-01", "01", "1", "é", "x/y", "", None]
    logs_df = make_df(
        spark,
        LOGS.raw_types,
        [{"date": day, "content": text} for day in days for text in (None, "")],
    )
    lake.raw.table(LOGS).append(logs_df.withColumn("dt", LOGS.day(logs_df["date"])))
    lake.raw.table(TRANSACTIONS).append(
        make_raw_transactions(
            spark, make_transaction("a", "?"), make_transaction(None, None)
        )
    )
    for read_back in (False, True):
        assert collect_rows(
            cleanse.rebuild_zone(lake.raw, lake.cleansed, read_back=read_back)
        ) == [
            ("transactions", "written", 2, 0, 0),
            ("ads", "skipped", 0, None, None),
            ("logs", "written", 14, 6, 6),
        ]


def test_pipeline_scans_topics_and_each_zone_once(spark, landing, lake):
    lines = [f"t{n},2024-03-01,7\n" for n in range(2000)]
    write_files(
        landing.root,
        {"transactions.csv": "transaction_id,date,product_id\n" + "".join(lines)},
    )
    assert (
        count_rows_read(spark, lambda: run_pipeline(landing, lake)) // len(lines) == 3
    )
    assert json.loads((lake.reports / "top-products.json").read_text()) == [
        {"product_id": "7", "count": 2000}
    ]


def test_file_with_different_header_is_read_by_column_name_in_any_directory(
    spark, lake, monkeypatch
):
    fallback_files = []
    original_records = LandingFolder.records
    monkeypatch.setattr(
        LandingFolder,
        "records",
        lambda self, files: fallback_files.extend(files.collect())
        or original_records(self, files),
    )
    lake.raw.table(TRANSACTIONS).append(
        make_raw_transactions(spark, make_transaction("own"))
    )
    reordered_csv = "date,product_id,transaction_id\n2024-03-01,8,b\n"
    write_files(lake.raw.path, {"transactions/dt=2024-03-01/part-9.csv": reordered_csv})
    assert collect_rows(cleanse.rebuild_zone(lake.raw, lake.cleansed))[0] == (
        "transactions",
        "written",
        2,
        2,
        1,
    )
    assert sorted(
        collect_rows(lake.cleansed.read("transactions"), "transaction_id", "product_id")
    ) == [("b", 8), ("own", 7)]
    assert [file.path for file in fallback_files] == ["dt=2024-03-01/part-9.csv"]


def test_pipeline_written_posts_use_native_reader_and_match_external_files(spark, lake):
    # These posts are synthetic test data.
    edge_case_post = {
        "content": 'é\r\n"\\|😀',
        "hashtags": ["", None, "NaN"],
        "mentions": [None, -1, 2**63 - 1],
        "timestamp": "0",
    }
    posts = [
        edge_case_post,
        edge_case_post,
        {
            "post_id": "",
            "user_id": -(2**63),
            "content": "NaN",
            "mentions": [],
            "timestamp": "",
        },
        {},
    ]
    posts_df = make_df(spark, SOCIAL_POSTS.raw_types, posts)
    posts_df = posts_df.select(SOCIAL_POSTS.day(posts_df["timestamp"]).alias("dt"), "*")
    lake.raw.table(SOCIAL_POSTS).append(posts_df)
    native_df = lake.raw.read(SOCIAL_POSTS)
    assert "MapInArrow" not in native_df._jdf.queryExecution().executedPlan().toString()
    assert row_counts(native_df) == row_counts(posts_df)

    write_files(lake.raw.path, {"social_logs/1970-01-01/posts.json": json.dumps(posts)})
    assert row_counts(lake.raw.read(SOCIAL_POSTS)) == row_counts(
        posts_df.union(posts_df)
    )


def test_invalid_utf8_is_replaced_in_both_partition_layouts(spark, lake):
    invalid_utf8 = b"date,content\n2024-03-01,\xe9 user_id=1\n"
    table = lake.raw.table(LOGS)
    table.append(
        make_df(spark, {"dt": "string", **LOGS.raw_types}, [{"dt": "2024-03-01"}])
    )
    (part_filename,) = data_files(table)["2024-03-01"]
    write_files(
        table.path,
        dict.fromkeys(
            ["2024-03-02/logs.csv", "dt=2024-03-02/logs.csv", f"dt=x/{part_filename}"],
            invalid_utf8,
        ),
    )
    assert row_counts(lake.raw.read(LOGS), "content") == {
        ("\N{REPLACEMENT CHARACTER} user_id=1",): 3,
        (None,): 1,
    }


@pytest.mark.parametrize("dataset", ["transactions", "products"])
def test_failed_rebuild_preserves_previous_table_state(
    spark, sample_dir, lake, dataset
):
    cleansed_df = cleansed(spark, sample_dir, dataset)
    failing_df = cleansed_df.filter(raise_error(lit("simulated failure")).isNull())
    for table_exists in (False, True):
        with pytest.raises(Exception, match="simulated failure"):
            lake.cleansed.replace(dataset, failing_df)
        assert lake.cleansed.has(dataset) == table_exists
        assert lake.cleansed.read(dataset).count() == table_exists * cleansed_df.count()
        lake.cleansed.replace(dataset, cleansed_df)


def test_empty_raw_dataset_does_not_overwrite_existing_table(spark, lake):
    assert cleanse.overwrite_if_nonempty(
        make_raw_transactions(spark, make_transaction("a")),
        lake.cleansed,
        "transactions",
    )
    write_files(
        lake.raw.path,
        {"transactions/2024-03-01/transactions.csv": "transaction_id,date\n"},
    )
    assert cleanse.rebuild(lake.raw, lake.cleansed, "transactions") == 0
    assert lake.cleansed.read("transactions").count() == 1


def test_rebuild_counts_dropped_rows_and_can_drop_partitions_or_change_format(
    spark, lake
):
    cleanse.overwrite_if_nonempty(
        make_raw_transactions(spark, make_transaction("earlier")),
        lake.cleansed,
        "transactions",
    )
    lake.raw.table(TRANSACTIONS).append(
        make_raw_transactions(
            spark, make_transaction("a", "?"), make_transaction("b", None)
        )
    )
    for zone in (lake.cleansed, replace(lake, cleansed_format="csv").cleansed):
        assert collect_rows(cleanse.rebuild_zone(lake.raw, zone, ["transactions"])) == [
            ("transactions", "written", 2, 0, 0)
        ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_merge_matches_rebuild_and_rewrites_only_changed_partitions(
    spark, lake, file_format
):
    zone = replace(lake, cleansed_format=file_format).cleansed
    existing = [
        make_transaction("moves", "2024-03-05"),
        make_transaction("stays", "2024-03-02"),
        make_transaction(None, "2024-03-03"),
    ]
    incoming = [
        make_transaction("moves", "2024-03-01"),
        make_transaction("stays", "2024-03-02"),
        make_transaction("stays", "2024-03-09"),
        make_transaction("", "2024-03-03", user_id="0"),
        make_transaction("new", "2024-03-03"),
    ]
    cleanse.overwrite_if_nonempty(
        make_raw_transactions(spark, *existing), zone, "transactions"
    )
    table = zone.table("transactions")
    files_before = data_files(table)

    with stopping_at(Table, "_overwrite_partitions"):
        maintain.merge_transactions(zone, make_raw_transactions(spark, *incoming))
    maintain.merge_transactions(zone, make_raw_transactions(spark, *incoming))
    files_after = data_files(table)
    assert row_counts(table.read()) == row_counts(
        clean_transactions(make_raw_transactions(spark, *existing, *incoming))
    )
    assert {
        day for day in files_after if files_after[day] != files_before.get(day)
    } == {"2024-03-01", "2024-03-03", "2024-03-05"}

    maintain.merge_transactions(zone, make_raw_transactions(spark, *incoming))
    assert data_files(table) == files_after


def test_insert_only_merge_does_not_rewrite_partition(spark, lake):
    cleanse.overwrite_if_nonempty(
        make_raw_transactions(spark, make_transaction("stored")),
        lake.cleansed,
        "transactions",
    )
    table = lake.cleansed.table("transactions")
    files_before = data_files(table)["2024-03-01"]
    maintain.merge_transactions(
        lake.cleansed,
        make_raw_transactions(
            spark, make_transaction("stored"), make_transaction("new")
        ),
    )
    assert files_before < data_files(table)["2024-03-01"] and table.read().count() == 2


@pytest.mark.parametrize(
    ("words", "most"), [(1 << 20, 1000), (1, 9000)], ids=["roomy sieve", "full sieve"]
)
def test_merge_shuffles_only_candidate_matches_and_loses_no_rows(
    spark, lake, monkeypatch, words, most
):
    monkeypatch.setattr("zoneflow.operators.sieve.WORDS", words)
    existing_df = make_raw_transactions(
        spark,
        *(make_transaction(f"t{n}", f"2024-03-0{2 + n % 3}") for n in range(3000)),
    )
    incoming_df = make_raw_transactions(
        spark, *(make_transaction(f"t{n}") for n in range(60))
    )
    cleanse.overwrite_if_nonempty(existing_df, lake.cleansed, "transactions")
    with noting_shuffles(spark) as shuffle_counts:
        maintain.merge_transactions(lake.cleansed, incoming_df)
    assert row_counts(lake.cleansed.read("transactions")) == row_counts(
        clean_transactions(existing_df.union(incoming_df))
    )
    assert sum(shuffle_counts) < most


def test_merge_scans_table_once_for_matches_and_once_for_rewrite(spark, lake):
    existing = [make_transaction(f"t{n}", "2024-03-02") for n in range(2000)]
    incoming_df = make_raw_transactions(
        spark, make_transaction("t0"), make_transaction("new", "2024-03-09")
    )
    cleanse.overwrite_if_nonempty(
        make_raw_transactions(spark, *existing), lake.cleansed, "transactions"
    )
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    # The third scan reads the staged copy.
    assert (
        count_rows_read(
            spark, lambda: maintain.merge_transactions(lake.cleansed, incoming_df)
        )
        // len(existing)
        == 3
    )
    assert lake.cleansed.read("transactions").count() == len(existing) + 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


@pytest.mark.parametrize("search", [None, ["2024-03-02", "2024-03-03"]])
def test_merge_retry_preserves_false_positive_matches(spark, lake, monkeypatch, search):
    monkeypatch.setattr("zoneflow.operators.sieve.WORDS", 1)

    def make_cleansed_df(*records):
        return clean_transactions(make_raw_transactions(spark, *records))

    table = lake.cleansed.table("transactions")
    unmatched_df = make_cleansed_df(
        make_transaction(None),
        make_transaction("a", "2024-03-02", user_id=None),
        make_transaction("b", "2024-03-03"),
    )
    unmatched_df = unmatched_df.union(unmatched_df)
    table.append(
        unmatched_df.union(
            make_cleansed_df(
                *(make_transaction(f"t{n}", "2024-03-02") for n in range(300))
            )
        )
    )
    incoming_df = make_cleansed_df(
        *(make_transaction(f"t{n}") for n in range(300)),
        make_transaction("new", "2024-03-03"),
    )

    with stopping_at(Table, "update"):
        maintain.merge_survivors(table, TRANSACTION_DEDUP_RULE, incoming_df, search)
    maintain.merge_survivors(table, TRANSACTION_DEDUP_RULE, incoming_df, search)
    assert row_counts(table.read()) == row_counts(unmatched_df.union(incoming_df))


def test_log_refresh_matches_rebuild_and_preserves_other_partitions(spark, lake):
    def make_logs(*pairs):
        return make_df(
            spark,
            LOGS.raw_types,
            [{"date": day, "content": f"user_id={user}"} for day, user in pairs],
        )

    existing_df = make_logs(("01", 1), ("1", 1), (None, 1), ("é", 1))
    incoming_df = make_logs(("1", 1), ("1", 2), ("", 2), ("é", 2), ("x/y", 1))
    cleanse.overwrite_if_nonempty(existing_df, lake.cleansed, "logs")
    files_before = data_files(lake.cleansed.table("logs"))
    for _ in range(2):
        maintain.refresh_log_days(lake.cleansed, incoming_df)
    assert row_counts(lake.cleansed.read("logs")) == row_counts(
        clean_logs(existing_df.union(incoming_df))
    )
    assert data_files(lake.cleansed.table("logs"))["01"] == files_before["01"]


def test_failed_report_exports_error_and_empty_report_exports_empty_array(spark, lake):
    cleanse.overwrite_if_nonempty(
        make_raw_transactions(spark, make_transaction("undated", None)),
        lake.cleansed,
        "transactions",
    )
    assert report.export_reports(lake.cleansed, lake.reports) == [
        "ads-performance",
        "logs-summary",
    ]
    assert json.loads((lake.reports / "top-products.json").read_text()) == []
    assert json.loads((lake.reports / "logs-summary.json").read_text()).keys() == {
        "error"
    }


def test_json_reports_use_downstream_key_names_and_preserve_nulls(spark, make_snapshot):
    snapshot = make_snapshot(
        raw_transactions=[
            make_transaction("a", product_id="9007199254740993"),
            make_transaction("b", product_id=None),
        ],
        raw_ads=[{"ad_name": 'Été "2024"', "ctr": "2.5"}],
        raw_logs=[{"content": "user_id=7"}],
    )
    assert [
        (*row[:4], json.loads(row[4]))
        for row in sorted(collect_rows(export_reports_json(spark, snapshot)))
    ] == [
        (
            "ads-performance",
            1,
            'Été "2024"',
            2.5,
            {"ad_name": 'Été "2024"', "avg(ctr)": 2.5},
        ),
        ("logs-summary", 1, "7", None, {"user_id": "7", "avg(response_time)": None}),
        (
            "top-products",
            1,
            "9007199254740993",
            1.0,
            {"product_id": "9007199254740993", "count": 1},
        ),
        ("top-products", 2, None, 1.0, {"product_id": None, "count": 1}),
    ]
