"""Shared test data builders and comparison helpers. All test records are synthetic."""

import datetime as dt
import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from zoneflow.datasets import TRANSACTIONS, to_schema_ddl
from zoneflow.session import create_small_dataframe
from zoneflow.sources.snapshot import SCHEMAS

START = dt.datetime(2024, 3, 1, tzinfo=dt.UTC)


def plain(value):
    """Normalize a value so that it is hashable and independent of the system time zone."""
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def collect_rows(df, *columns) -> list[tuple]:
    return [plain(row) for row in (df.select(*columns) if columns else df).collect()]


def row_counts(df, *columns) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def apply_column_function(spark, column_fn, texts) -> list:
    """Apply a column function to each text and collect the results."""
    df = create_small_dataframe(spark, zip(texts), "text string")
    return [value for (value,) in collect_rows(df, column_fn(df["text"]))]


def make_df(spark, types: dict, records: list[dict]):
    return create_small_dataframe(
        spark,
        ([record.get(name) for name in types] for record in records),
        to_schema_ddl(types),
    )


def timestamp_at(seconds: int) -> str:
    """Return the timestamp string for the given number of seconds after 2024-03-01 00:00:00 UTC."""
    return f"{START + dt.timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S}"


def make_transaction(transaction_id, date="2024-03-01", **fields) -> dict:
    defaults = {
        "user_id": "1",
        "product_id": "7",
        "quantity": "1",
        "total_amount": "9.5",
        "payment_method": "Cash",
    }
    return {"transaction_id": transaction_id, "date": date, **defaults, **fields}


def make_raw_transactions(spark, *records: dict):
    df = make_df(spark, TRANSACTIONS.raw_types, records)
    return df.withColumn("dt", TRANSACTIONS.day(df["date"]))


def make_message_rows(topic: str, values, first_offset: int = 0) -> list[dict]:
    """Build message rows for one topic partition. Dicts are serialized to JSON; other values are left unchanged."""
    payloads = (
        json.dumps(value) if isinstance(value, dict) else value for value in values
    )
    return [
        {
            "topic": topic,
            "partition_id": 0,
            "msg_offset": offset,
            "sent_at": START,
            "value": payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def messages(spark, rows: list[dict]):
    return create_small_dataframe(
        spark, (row.values() for row in rows), SCHEMAS["topic_messages"]
    )


def to_local_path(path) -> Path:
    return Path(str(path).removeprefix("file:"))


def write_files(root, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        file = to_local_path(root) / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode() if isinstance(content, str) else content)


def data_files(table) -> dict[str, set[str]]:
    """Return file names by partition. Spark never reuses names, so equal names mean a partition was not rewritten."""
    return {
        name: {file.name for file in folder.children()}
        for name, folder in table.folders().items()
    }


@contextmanager
def stopping_at(owner, method: str, call: int = 1):
    """Expects the block to be cut short by a simulated stop just before the given call of a method."""
    original, calls = getattr(owner, method), []

    def failing_method(*args, **kwargs):
        calls.append(args)
        if len(calls) >= call:
            raise RuntimeError("simulated stop")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, failing_method), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


@contextmanager
def noting_shuffles(spark):
    """Record the number of rows shuffled by each write in the block, with automatic broadcast joins disabled."""
    shuffled_row_counts = []
    config_key = "spark.sql.autoBroadcastJoinThreshold"

    def instrument(write):
        def wrapper(writer, *args, **kwargs):
            writer._df.collect()
            shuffled_row_counts.append(
                _count_shuffled_rows(writer._df._jdf.queryExecution().executedPlan())
            )
            write(writer, *args, **kwargs)

        return wrapper

    patched_methods = {
        name: instrument(getattr(DataFrameWriter, name)) for name in ("save", "parquet")
    }
    spark.conf.set(config_key, -1)
    try:
        with mock.patch.multiple(DataFrameWriter, **patched_methods):
            yield shuffled_row_counts
    finally:
        spark.conf.unset(config_key)


def count_rows_read(spark, action) -> int:
    """Run ``action`` and return the number of input records its tasks read. Cached rows count once per batch."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().nextJobId()
    action()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _count_shuffled_rows(plan) -> int:
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return _count_shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return rows_written + sum(
        _count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
