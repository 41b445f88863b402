import json

import pytest

from tests.helpers import collect_rows, write_files
from zoneflow.cli import main
from zoneflow.datasets import SOCIAL_POSTS, TRANSACTIONS

HEADER = "transaction_id,product_id,date\n"
# The account and its password are synthetic test data.
FILES = {
    "2024-03-01/transactions.csv": HEADER + "a,7,2024-03-01 09:00:00\nb,7,\n",
    "ads.csv": "ad_name,start_date,ctr\nSpring,2024-03-01,2.5\n",
    "server_logs.txt": "[2024-03-01 09:00:00] user_id=3 response_time=0.5s\n",
    "social_posts.json": '[{"post_id": "p", "timestamp": 1709251200000}]',
    "users.csv": "id,password,email\n3.0,made-up,A@shop.example\n",
}


@pytest.fixture
def run(spark, landing, lake):
    write_files(landing.root, FILES)

    def run_command(name: str, *args: str, with_landing: bool = True) -> int:
        path_args = [
            "--lake",
            str(lake.root),
            *(["--landing", str(landing.root)] if with_landing else []),
        ]
        return main([name, *path_args, *args])

    return run_command


def document(lake, name: str):
    return json.loads((lake.reports / f"{name}.json").read_text())


def test_pipeline_ingests_rows_appended_to_landing_file(run, landing, lake):
    assert run("run") == 0
    assert document(lake, "top-products") == [{"product_id": "7", "count": 1}]
    assert document(lake, "ads-performance") == [{"ad_name": "Spring", "avg(ctr)": 2.5}]
    assert document(lake, "logs-summary") == [
        {"user_id": "3", "avg(response_time)": 0.5}
    ]
    assert collect_rows(lake.raw.quarantine.read(), "reason") == [("no_day",)]

    path = "2024-03-01/transactions.csv"
    write_files(landing.root, {path: FILES[path] + "c,7,2024-03-02\n"})
    assert run("run") == 0
    assert (
        lake.raw.read(TRANSACTIONS).count(),
        lake.raw.read(SOCIAL_POSTS).count(),
    ) == (3, 1)
    assert document(lake, "top-products") == [{"product_id": "7", "count": 2}]


def test_stages_run_individually_and_exit_nonzero_on_failure(run, lake):
    assert run("backfill") == run("consume", with_landing=False) == 0
    assert run("cleanse", "ads", "social_posts", with_landing=False) == 0
    assert run("report", with_landing=False) == 1
    assert (
        "error" in document(lake, "top-products")
        and len(document(lake, "ads-performance")) == 1
    )
    assert collect_rows(lake.cleansed.read("social_posts"), "post_id") == [("p",)]


def test_export_is_cleansed_directly_from_landing_files(run, lake):
    assert run("cleanse-export", "users") == 0
    assert collect_rows(lake.cleansed.read("users"), "id", "email") == [
        (3, "a@shop.example")
    ]


def test_watch_then_publish_changes_publishes_file_only_once(run, lake):
    assert run("watch") == run("publish-changes") == 0
    assert lake.topics.read(["ads"]).count() == 1


def test_migrates_legacy_zone_and_erases_user(run, spark, lake, tmp_path):
    write_files(
        tmp_path,
        {
            "old/transactions/2024-03-01/t.csv": "date,user_id\n2024-03-01,0\n2024-03-01,1\n"
        },
    )
    spark.range(1).toDF("user_id").write.parquet(str(tmp_path / "users"))
    assert run("migrate", str(tmp_path / "old"), with_landing=False) == 0
    assert run("erase", str(tmp_path / "users"), with_landing=False) == 0
    assert collect_rows(lake.raw.read(TRANSACTIONS), "user_id") == [("1",)]
