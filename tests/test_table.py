import random
import threading
from collections import Counter
from dataclasses import replace

import pytest

from tests.helpers import row_counts, data_files, to_local_path, stopping_at
from zoneflow.session import create_small_dataframe
from zoneflow.sources.formats import CSV, PARQUET
from zoneflow.sources.paths import LakePath
from zoneflow.sources.table import NULL_PARTITION, Batch, Table, TextPartitionedTable

SCHEMA = "day string, text string"
ROWS = [("a", "1"), ("b", "2"), (None, "3")]


@pytest.fixture
def table(spark, lake) -> Table:
    seeded_table = Table(lake.root / "table [1]", SCHEMA, "day")
    seeded_table.append(create_small_dataframe(spark, ROWS, SCHEMA))
    return seeded_table


def test_missing_table_reads_as_empty(lake):
    assert Table(lake.root, SCHEMA, "day").read().collect() == []


def test_overwrite_drops_partitions_missing_from_new_data(spark, table):
    table.overwrite(create_small_dataframe(spark, [("c", "4")], SCHEMA))
    assert row_counts(table.read()) == {("c", "4"): 1}


def test_overwrite_failure_in_final_stage_preserves_existing_data(spark, table):
    failing_df = spark.range(4).selectExpr(
        "'a' AS day", "if(id < 3, 'new', raise_error('simulated failure')) AS text"
    )
    with pytest.raises(Exception, match="simulated failure"):
        replace(table, rebalance=False).overwrite(failing_df)
    assert row_counts(table.read()) == Counter(ROWS)


def test_append_moves_files_concurrently(spark, table, monkeypatch):
    barrier = threading.Barrier(len(ROWS), timeout=30)
    original_move_to = LakePath.move_to

    def move_after_barrier(source, target):
        if source.name.startswith("part-"):
            barrier.wait()
        original_move_to(source, target)

    monkeypatch.setattr(LakePath, "move_to", move_after_barrier)
    table.append(create_small_dataframe(spark, ROWS, SCHEMA))
    assert row_counts(table.read()) == Counter(ROWS * 2)


def test_update_rewrites_only_target_partitions_and_can_empty_one(spark, table):
    files_before = data_files(table)
    table.update({"a", "c"}, lambda df: df.selectExpr("'c' AS day", "text"))
    assert row_counts(table.read()) == Counter([("c", "1"), *ROWS[1:]])
    assert data_files(table)["b"] == files_before["b"]
    assert row_counts(
        spark.read.parquet(table.path.literal), "day", "text"
    ) == row_counts(table.read())


def test_append_is_idempotent_per_writer_and_batch_id(spark, table):
    for batch in [Batch("one", 0), Batch("one", 0), Batch("one", 1), Batch("two", 0)]:
        table.append(create_small_dataframe(spark, ROWS[:1], SCHEMA), batch)
    assert row_counts(table.read())[ROWS[0]] == 4


@pytest.mark.parametrize(
    "call", [1, 2, 3], ids=["before the note", "before any file", "between files"]
)
def test_retrying_interrupted_append_writes_rows_exactly_once(spark, table, call):
    df = create_small_dataframe(spark, ROWS, SCHEMA)
    batch = Batch("writer", 0)
    with stopping_at(LakePath, "move_to", call):
        table.append(df, batch)
    table.append(df, batch)
    assert row_counts(table.read()) == Counter(ROWS * 2)


def test_update_interrupted_after_clearing_partition_loses_no_data(spark, table):
    def duplicate_rows(df):
        return df.union(df)

    with stopping_at(Table, "_overwrite_partitions"):
        table.update({"a"}, duplicate_rows, Batch("writer", 0))
    create_small_dataframe(spark, [], "text string").write.mode("overwrite").parquet(
        str(table.folders()["a"])
    )
    expected = Counter([*ROWS, ROWS[0]])
    assert row_counts(table.read()) == expected

    table.update({"a"}, duplicate_rows, Batch("writer", 0))
    table.append(create_small_dataframe(spark, [("a", "later")], SCHEMA))
    table.recover()
    assert row_counts(table.read()) == expected + Counter([("a", "later")])


@pytest.mark.parametrize("file_format", [CSV, PARQUET], ids=["csv", "parquet"])
def test_arbitrary_partition_values_and_text_round_trip(spark, lake, file_format):
    partition_values = [
        "007",
        "7",
        "../x",
        "a/b]",
        "a}{",
        "%2F",
        " ",
        "é😀",
        "~",
        "\0",
        "x" * 999,
        NULL_PARTITION,
        None,
    ]
    rng = random.Random(4)
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "é",
        "\N{BYTE ORDER MARK}",
    ]
    texts = (
        "".join(rng.choices(special_chars, k=rng.randint(0, 5))) for _ in range(2000)
    )
    rows = [(rng.choice(partition_values), text or None) for text in texts]
    table = TextPartitionedTable(lake.root / "table", SCHEMA, "day", file_format)
    table.append(create_small_dataframe(spark, rows, SCHEMA))
    assert row_counts(table.read()) == Counter(rows)
    assert table.folders().keys() == table.partitions_of(table.read())
    assert [entry.name for entry in to_local_path(lake.root).iterdir()] == ["table"]
