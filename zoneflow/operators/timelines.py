"""Per-user sessionization and time-range lookups.

The data is heavily skewed: one account can hold a third of all rows. These operators therefore never sort a user's
rows in a single task or join them pairwise. Rows are pre-aggregated by user and fixed-width time slot, so the size of
a window partition depends on the time range rather than on the user's event volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from zoneflow.functions.times import time_bucket
from zoneflow.operators.joins import lookup_join


def activity_spans(
    actions: DataFrame, gap_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate ``acted_at`` by user and ``gap_seconds``-wide slot. A slot is too short to contain a session gap."""
    return (
        actions.groupBy(
            "user_id", time_bucket(unix_seconds("acted_at"), gap_seconds).alias("slot")
        )
        .agg(
            F.min("acted_at").alias("session_start"),
            F.max("acted_at").alias("session_end"),
            *agg_exprs,
        )
        .drop("slot")
    )


def assign_session_numbers(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign the same ``session`` number to a user's spans that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        unix_seconds("session_start") - unix_seconds(previous_end) > gap_seconds
    )
    return spans.withColumn("session", is_new_session).withColumn(
        "session", count_if("session").over(window)
    )


def merge_sessions(numbered_spans: DataFrame, *count_cols: str) -> DataFrame:
    """Merge numbered spans into one row per session, summing ``count_cols``."""
    return (
        numbered_spans.groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .drop("session")
    )


def asof_join(probes: DataFrame, events: DataFrame, within: int) -> DataFrame:
    """As-of join probes ``(user_id, second, ...)`` to events ``(user_id, second, value)``.

    Adds ``latest``: the ``second`` and ``value`` of the user's most recent event at the probe time or up to
    ``within`` seconds earlier, or null if there is none. Ties in the same second resolve to the greatest value.
    """
    probe_times = _replicate_to_previous_slot(
        probes.select("user_id", "second"), within
    ).withColumn("asked", lit(True))
    timeline = (
        events.withColumn("slot", time_bucket(col("second"), within))
        .unionByName(probe_times, allowMissingColumns=True)
        .groupBy("user_id", "slot", "second")
        .agg(F.max("value").alias("value"), F.max("asked").alias("asked"))
    )
    event = when(isnotnull("value"), struct("second", "value"))
    latest_events = (
        timeline.withColumn(
            "latest", F.max(event).over(_slot_window().orderBy("second"))
        )
        .filter(col("asked") & (col("second") - col("latest.second") <= within))
        .groupBy("user_id", "second")
        .agg(F.max("latest").alias("latest"))
    )
    return lookup_join(probes, latest_events, ["user_id", "second"], "left")


def count_distinct_after(
    probes: DataFrame, events: DataFrame, within: int
) -> DataFrame:
    """Count distinct ids in the events ``(user_id, second, id)`` following each distinct probe ``(user_id, second)``.

    ``n_ids`` is the distinct count from the probe time to ``within`` seconds later, and ``first_second`` is the
    earliest event time in that range. Within a slot, an id counts for probes up to its last event in that slot, and
    again from ``within`` seconds before its first event in the next. The count is a running sum of these +1/-1 deltas.
    """
    second, slot = col("second"), col("slot")
    replicated = _replicate_to_previous_slot(events, within)
    is_same_slot = time_bucket(second, within) == slot
    id_bounds = replicated.groupBy("user_id", "slot", "id").agg(
        F.max(when(is_same_slot, second)).alias("last"),
        F.min(when(~is_same_slot, second)).alias("next"),
    )

    def build_delta(required_col: str, at_second: Column, delta: int) -> Column:
        return when(
            isnotnull(required_col),
            struct(at_second.alias("second"), lit(delta).alias("step")),
        )

    deltas = array(
        build_delta("last", slot * within, 1),
        build_delta("last", col("last") + 1, -1),
        build_delta("next", greatest(col("next") - within, col("last") + 1), 1),
    )
    probe_times = probes.select(
        "user_id",
        "second",
        time_bucket(second, within).alias("slot"),
        lit(True).alias("asked"),
    )
    timeline = (
        id_bounds.select("user_id", "slot", inline(array_compact(deltas)))
        .unionByName(
            replicated.select("user_id", "slot", "second", second.alias("event")),
            allowMissingColumns=True,
        )
        .unionByName(probe_times, allowMissingColumns=True)
        .groupBy("user_id", "slot", "second")
        .agg(
            F.sum("step").alias("step"),
            F.min("event").alias("event"),
            F.max("asked").alias("asked"),
        )
    )
    n_ids = zeroifnull(F.sum("step").over(_slot_window().orderBy("second")))
    next_event_second = F.min("event").over(_slot_window().orderBy(desc("second")))
    return (
        timeline.withColumns(
            {"n_ids": n_ids, "first_second": when(n_ids > 0, next_event_second)}
        )
        .filter("asked")
        .select("user_id", "second", "n_ids", "first_second")
    )


def _slot_window() -> WindowSpec:
    return Window.partitionBy("user_id", "slot")


def _replicate_to_previous_slot(df: DataFrame, slot_seconds: int) -> DataFrame:
    slot = time_bucket(col("second"), slot_seconds)
    return df.withColumn("slot", explode(array(slot, slot - 1)))
