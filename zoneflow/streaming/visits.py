"""Streaming sessionization and purchase matching on the user-action feed, whose events may arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from zoneflow.analytics.visits import SESSION_GAP
from zoneflow.datasets import EXPORT_TYPES, TRANSACTIONS
from zoneflow.functions.times import DAY_SECONDS, as_timestamp, time_bucket, utc_day
from zoneflow.functions.values import as_integer, present
from zoneflow.operators import timelines
from zoneflow.operators.cleansing import of_known_users
from zoneflow.operators.joins import lookup_join, null_safe_anti_join
from zoneflow.operators.messages import decode_fields, decode_feed
from zoneflow.session import cached
from zoneflow.sources.table import NULL_PARTITION, Batch, Table
from zoneflow.sources.topics import Topics
from zoneflow.streaming.increments import deduplicate_stream
from zoneflow.streaming.job import StreamJob


@dataclass(frozen=True)
class LiveSessions(StreamJob):
    """Incrementally update user sessions. A late action may extend a session or merge two, regardless of their age.

    Spark's session windows are either finalized permanently or all re-emitted in every batch. Instead, each
    micro-batch merges its actions with the affected stored sessions and rewrites only those date partitions.

    Sessions are partitioned by end date, so an action only needs to be compared with sessions ending on the same
    day or the next. The few sessions longer than a day are stored in the null partition, which is always read.
    """

    gap: int = SESSION_GAP

    @property
    def table(self) -> Table:
        schema = "user_id bigint, session_start timestamp, session_end timestamp, n_actions bigint, end_date date"
        return Table(self.folder / "sessions", schema, "end_date")

    def follow(self, broker: Topics, every: str | None = None) -> StreamingQuery:
        return self.start(_read_action_stream(broker), every=every)

    def plan(self, actions: DataFrame) -> DataFrame:
        return deduplicate_stream(_parse_action_timestamps(actions)).select(
            "user_id", "acted_at"
        )

    def write(self, actions: DataFrame, batch: Batch) -> None:
        self.table.recover()
        epoch = unix_seconds("acted_at")
        candidate_dates = sequence(
            _epoch_to_day(epoch - self.gap),
            _epoch_to_day(epoch + self.gap + DAY_SECONDS),
        )
        partitions = self.table.partitions_of(
            actions.select(explode(candidate_dates).alias("end_date"))
        )
        candidates = self.table.read({*partitions, NULL_PARTITION}).withColumn(
            "is_stored", lit(True)
        )
        stored = lookup_join(
            candidates, actions.select("user_id").distinct(), "user_id", "left_semi"
        )
        spans = timelines.activity_spans(
            actions, self.gap, count("*").alias("n_actions")
        )
        numbered = timelines.assign_session_numbers(
            stored.unionByName(spans, allowMissingColumns=True), self.gap
        )
        has_new_span = F.max(isnull("is_stored")).over(
            Window.partitionBy("user_id", "session")
        )

        with cached(
            numbered.withColumn("changed", has_new_span).filter("changed")
        ) as changed:
            superseded = changed.filter("is_stored").select(*self.table.columns)
            is_short = (
                unix_seconds("session_end") - unix_seconds("session_start")
                <= DAY_SECONDS
            )
            end_date = when(is_short, utc_day(col("session_end")))
            merged = timelines.merge_sessions(changed, "n_actions").withColumn(
                "end_date", end_date
            )
            self.table.update(
                self.table.partitions_of(merged.unionByName(superseded)),
                lambda df: null_safe_anti_join(
                    df, superseded, ["user_id", "session_start"]
                ).unionByName(merged),
                batch,
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("end_date")


@dataclass(frozen=True)
class LivePurchaseMatches(StreamJob):
    """Match purchase actions to transactions booked shortly afterwards to detect incomplete checkouts.

    Either side may arrive first, with unbounded delay, so both are stored in a table partitioned by date.
    Each micro-batch recomputes matches only for the affected time slots.
    """

    within: int = 600

    output_mode = "append"

    @property
    def events(self) -> Table:
        """Table of transaction and purchase events. Purchases have a null ``id``."""
        return Table(
            self.folder / "events",
            "user_id bigint, second bigint, id string, date date",
            "date",
        )

    @property
    def matches(self) -> Table:
        schema = "user_id bigint, purchased_at timestamp, n_transactions bigint, first_booked_at timestamp, date date"
        return Table(self.folder / "matches", schema, "date")

    def follow(self, broker: Topics, every: str | None = None) -> StreamingQuery:
        transactions = decode_feed(broker.stream([TRANSACTIONS.topic]), TRANSACTIONS)
        return self.start(_read_action_stream(broker), transactions, every=every)

    def plan(self, actions: DataFrame, transactions: DataFrame) -> DataFrame:
        purchases = _parse_action_timestamps(
            actions.filter("action = 'purchase'")
        ).select("user_id", unix_seconds("acted_at").alias("second"))
        bookings = transactions.select(
            as_integer(col("user_id")).alias("user_id"),
            unix_seconds(as_timestamp(col("date"))).alias("second"),
            present(col("transaction_id")).alias("id"),
        ).dropna()
        return of_known_users(bookings).unionByName(purchases, allowMissingColumns=True)

    def write(self, new_events: DataFrame, batch: Batch) -> None:
        epoch = col("second")
        self.events.append(new_events.withColumn("date", _epoch_to_day(epoch)), batch)

        # An event affects purchases in its own slot and the previous one, and each purchase looks one slot ahead.
        slot = time_bucket(epoch, self.within)
        match_slots = explode(array(slot, slot + 1))
        dates = sequence(
            _epoch_to_day((slot - 1) * self.within),
            _epoch_to_day((slot + 2) * self.within - 1),
        )
        stored = self.events.read(
            self.events.partitions_of(new_events.select(explode(dates).alias("date")))
        )

        with cached(
            _semi_join_on_slot(
                stored.filter("id IS NULL"), match_slots, new_events, slot
            ).distinct()
        ) as purchases:
            bookings = _semi_join_on_slot(
                stored.filter("id IS NOT NULL"), slot, purchases, match_slots
            )
            matched = timelines.count_distinct_after(
                purchases, bookings, self.within
            ).select(
                "user_id",
                timestamp_seconds("second").alias("purchased_at"),
                col("n_ids").alias("n_transactions"),
                timestamp_seconds("first_second").alias("first_booked_at"),
                _epoch_to_day(epoch).alias("date"),
            )
            with cached(matched):
                self.matches.upsert(matched, ["user_id", "purchased_at"])

    def result(self) -> DataFrame:
        return self.matches.read().drop("date")


def _read_action_stream(broker: Topics) -> DataFrame:
    """Stream exported user actions, which must already be published to their own topic."""
    topic = "user_actions"
    actions = decode_fields(
        broker.stream([topic]).select("value"),
        dict.fromkeys(EXPORT_TYPES[topic], "string"),
    )
    return actions.withColumn("user_id", as_integer(col("user_id")))


def _semi_join_on_slot(
    left: DataFrame, left_slot: Column, right: DataFrame, right_slot: Column
) -> DataFrame:
    right_keys = right.select("user_id", right_slot.alias("slot")).distinct()
    return lookup_join(
        left.withColumn("slot", left_slot), right_keys, ["user_id", "slot"], "left_semi"
    ).drop("slot")


def _parse_action_timestamps(actions: DataFrame) -> DataFrame:
    parsed = of_known_users(actions).withColumn(
        "acted_at", as_timestamp(col("timestamp"))
    )
    return parsed.filter(isnotnull("acted_at")).drop("timestamp")


def _epoch_to_day(epoch: Column) -> Column:
    return utc_day(timestamp_seconds(epoch))
