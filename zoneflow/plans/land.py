"""Landing: ingest topic messages into the date partitions of the raw zone."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, to_json, when

from zoneflow.datasets import FEEDS, LOGS, Feed
from zoneflow.operators import messages
from zoneflow.operators.joins import null_safe_anti_join
from zoneflow.session import cached, run_in_parallel
from zoneflow.sources.formats import KEEP_NULLS
from zoneflow.sources.raw_zone import RawZone
from zoneflow.sources.table import Batch
from zoneflow.sources.topics import Topics


def land(
    messages_df: DataFrame,
    raw: RawZone,
    feeds: Sequence[Feed] = FEEDS,
    batch: Batch | None = None,
) -> None:
    """Append each message to its event-date partition, however late it arrives, or quarantine it if rejected.

    With a ``batch``, the call is idempotent: a retry appends only what is still missing. A receipt for each
    topic partition is written after all other writes have completed.
    """
    decoded = messages.decode(messages_df, feeds).withColumn(
        "value", when(isnotnull("reason"), col("value"))
    )
    with cached(
        decoded.select(*messages.POSITION_COLUMNS, "value", "record", "dt", "reason")
    ) as decoded:
        if not decoded.count():
            return
        writes = [
            partial(raw.table(feed).append, messages.to_raw_rows(decoded, feed), batch)
            for feed in feeds
        ]
        run_in_parallel(
            raw.path.spark, [*writes, partial(quarantine, decoded, raw, batch)]
        )
        if batch:
            raw.receipts.append(_build_receipts(decoded, batch), batch)


def quarantine(decoded: DataFrame, raw: RawZone, batch: Batch | None = None) -> None:
    """Append rejected messages to the quarantine, without duplicates, for later repair and replay."""
    rejected = messages.get_rejected_messages(decoded)
    if batch is None:
        raw.quarantine.recover()
        rejected = null_safe_anti_join(
            rejected, raw.quarantine.read(), messages.POSITION_COLUMNS
        )
    raw.quarantine.append(rejected, batch)


def resend_repaired(raw: RawZone, topics: Topics) -> None:
    """Republish quarantined messages that can be repaired and have not been replayed yet."""
    raw.repairs.recover()
    pending = null_safe_anti_join(
        raw.quarantine.read(), raw.repairs.read(), messages.POSITION_COLUMNS
    )
    with cached(messages.repair_messages(pending)) as repaired:
        path_expr = "concat_ws('/', 'quarantine', topic, partition_id) AS path"
        topics.publish(
            repaired.selectExpr(
                path_expr, "msg_offset AS position", "resend_to AS topic", "value"
            )
        )
        raw.repairs.append(repaired)


def land_log_lines(
    messages_df: DataFrame, raw: RawZone, batch: Batch | None = None
) -> None:
    """Append log messages as JSON Lines, partitioned by ``dt``."""
    # Escape non-ASCII characters so that Unicode line separators cannot split a record.
    line = to_json(
        struct(*LOGS.raw_types),
        {**KEEP_NULLS, "writeNonAsciiCharacterAsCodePoint": "true"},
    )
    raw.log_lines.append(
        messages.decode_feed(messages_df, LOGS).select("dt", line.alias("line")), batch
    )


def _build_receipts(decoded: DataFrame, batch: Batch) -> DataFrame:
    return decoded.groupBy("topic", "partition_id").agg(
        lit(batch.number).cast("bigint").alias("batch"),
        count("dt").alias("n_landed"),
        count("reason").alias("n_rejected"),
        F.max("msg_offset").alias("last_offset"),
    )
