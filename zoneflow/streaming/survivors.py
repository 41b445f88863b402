"""Streaming tables and counts over cleansed records, where a later message may supersede an earlier one.

Spark's state store holds each key's survivor (the record kept by deduplication) and the dates of all its versions.
A batch only has to scan those date partitions, so its cost does not grow with the history.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from zoneflow.datasets import ADS, SOCIAL_POSTS, TRANSACTIONS
from zoneflow.operators import cleansing, messages
from zoneflow.operators.joins import null_safe_semi_join
from zoneflow.operators.ranking import TOP_K
from zoneflow.operators.reports import ADS_PERFORMANCE, TOP_PRODUCTS
from zoneflow.operators.survivors import DedupRule
from zoneflow.plans.maintain import merge_survivors
from zoneflow.plans.report import read_document, write_document
from zoneflow.sources.cleansed_zone import CleansedZone
from zoneflow.sources.raw_zone import RawZone
from zoneflow.sources.table import Batch, Table
from zoneflow.streaming.increments import IncrementalTotals
from zoneflow.streaming.job import StreamJob


def deduplicate_with_history(prepared_df: DataFrame, rule: DedupRule) -> DataFrame:
    """Return each key's survivor, with the number of records seen (``copies``) and their distinct dates (``days``)."""
    state_df = prepared_df.groupBy(*rule.key).agg(
        F.min(rule.version()).alias("best"),
        count("*").alias("copies"),
        collect_set("date").alias("days"),
    )
    return state_df.select(*rule.unpack("best"), "copies", "days")


def get_candidate_partitions(table: Table, survivors_df: DataFrame) -> set[str]:
    """Return the partitions that may contain a previous survivor. Keys seen only once have none."""
    return table.partitions_of(
        survivors_df.filter("copies > 1").select(explode("days").alias("date"))
    )


class LiveTransactions(StreamJob):
    """Maintains its own cleansed transactions table directly from the topic."""

    topics = (TRANSACTIONS.topic,)

    @property
    def table(self) -> Table:
        return CleansedZone(self.folder).table("transactions")

    @property
    def quarantine(self) -> Table:
        return RawZone(self.folder).quarantine

    def plan(self, messages_df: DataFrame) -> DataFrame:
        decoded_df = messages.decode(messages_df, [TRANSACTIONS])
        prepared_df = cleansing.prepare_transactions(
            messages.to_raw_rows(decoded_df, TRANSACTIONS)
        )
        survivors_df = deduplicate_with_history(
            prepared_df, cleansing.TRANSACTION_DEDUP_RULE
        )
        return survivors_df.unionByName(
            messages.get_rejected_messages(decoded_df), allowMissingColumns=True
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        self.quarantine.append(batch_df.filter(isnotnull("reason")), batch)
        survivors_df = batch_df.filter(isnull("reason"))
        candidate_partitions = get_candidate_partitions(self.table, survivors_df)
        merge_survivors(
            self.table,
            cleansing.TRANSACTION_DEDUP_RULE,
            survivors_df,
            candidate_partitions,
            batch,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DeduplicatedCounts(StreamJob):
    """Counts deduplicated records per item, retracting a record's counts when it is superseded.

    An append-only ledger records the values that each survivor was counted under.
    """

    # The deduplication key, and the columns (including ``date``) that determine which items a record counts toward.
    key: ClassVar[str]
    counted: ClassVar[Sequence[str]]
    item_schema: ClassVar[str]
    measure: ClassVar[str]

    @property
    def counts(self) -> IncrementalTotals:
        """Per-item counts, excluding items whose count is zero."""
        schema = f"{self.item_schema}, {self.measure} bigint"
        return IncrementalTotals(
            self.folder / "counts",
            schema,
            {self.measure: F.sum},
            keep=f"{self.measure} <> 0",
        )

    @abstractmethod
    def items(self, survivors_df: DataFrame) -> DataFrame:
        """Return one row per survivor and item, matching ``item_schema``."""

    def write(self, survivors_df: DataFrame, batch: Batch) -> None:
        entries_df = survivors_df.select(self.key, "copies", *self.counted)
        ledger = Table(
            self.folder / "ledger", entries_df.schema.toNullable().toDDL(), "date"
        )
        ledger.recover()
        superseded_df = (
            null_safe_semi_join(
                ledger.read(get_candidate_partitions(ledger, survivors_df)),
                survivors_df.filter("copies > 1"),
                [self.key],
            )
            .groupBy(self.key)
            .agg(max_by(struct(*self.counted), "copies").alias("latest"))
            .select("latest.*")
        )
        self.counts.add(
            self._signed(survivors_df, 1).union(self._signed(superseded_df, -1)), batch
        )
        # Append to the ledger last, so that a batch retried before its counts were committed reads the same ledger.
        ledger.append(entries_df, batch)

    def _signed(self, survivors_df: DataFrame, sign: int) -> DataFrame:
        return self.items(survivors_df).withColumn(self.measure, lit(sign))


@dataclass(frozen=True)
class LiveTopProducts(DeduplicatedCounts):
    """Publishes the most-purchased products after every batch. Replayed messages are not double-counted."""

    k: int = TOP_K

    topics = (TRANSACTIONS.topic,)
    key = "transaction_id"
    counted = ("product_id", "date")
    item_schema = "product_id bigint"
    measure = TOP_PRODUCTS.measure

    def plan(self, messages_df: DataFrame) -> DataFrame:
        prepared_df = cleansing.prepare_transactions(
            messages.decode_feed(messages_df, TRANSACTIONS)
        )
        return deduplicate_with_history(prepared_df, cleansing.TRANSACTION_DEDUP_RULE)

    def items(self, survivors_df: DataFrame) -> DataFrame:
        return survivors_df.select("product_id")

    def write(self, survivors_df: DataFrame, batch: Batch) -> None:
        super().write(survivors_df, batch)
        write_document(
            TOP_PRODUCTS,
            TOP_PRODUCTS.rank_totals(self.counts.read(), self.k),
            self.folder,
        )

    def result(self) -> DataFrame:
        return read_document(TOP_PRODUCTS, self.folder)


class LiveHashtagCounts(DeduplicatedCounts):
    """Maintains post counts per date and hashtag. An edit retracts the post from its previous date and hashtags."""

    topics = (SOCIAL_POSTS.topic,)
    key = "post_id"
    counted = ("hashtags", "date")
    item_schema = "date date, hashtag string"
    measure = "n_posts"

    def plan(self, messages_df: DataFrame) -> DataFrame:
        prepared_df = cleansing.prepare_social_posts(
            messages.decode_feed(messages_df, SOCIAL_POSTS)
        )
        return deduplicate_with_history(prepared_df, cleansing.POST_DEDUP_RULE).drop(
            "content", "mentions"
        )

    def items(self, survivors_df: DataFrame) -> DataFrame:
        return survivors_df.select("date", explode("hashtags").alias("hashtag"))

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass(frozen=True)
class LiveAdsPerformance(StreamJob):
    """Publishes the ad names with the highest mean click-through rate after every batch.

    Each batch writes only the ads that it updates. An ad name has only a few deduplicated ads, so its mean is
    recomputed from their latest rates, which avoids the rounding errors of subtracting from a running sum.
    """

    k: int = TOP_K

    topics = (ADS.topic,)

    @property
    def rates(self) -> IncrementalTotals:
        """Each ad's latest click-through rate, using ``copies`` as the version number."""
        schema = "ad_name string, platform string, objective string, latest struct<copies: bigint, ctr: double>"
        return IncrementalTotals(self.folder / "rates", schema, {"latest": F.max})

    def plan(self, messages_df: DataFrame) -> DataFrame:
        ads = deduplicate_with_history(
            cleansing.prepare_ads(messages.decode_feed(messages_df, ADS)),
            cleansing.AD_DEDUP_RULE,
        )
        return ads.select(*cleansing.AD_KEY, struct("copies", "ctr").alias("latest"))

    def write(self, ads: DataFrame, batch: Batch) -> None:
        self.rates.add(ads, batch)
        ranked_df = ADS_PERFORMANCE.rank(
            self.rates.read().select("ad_name", "latest.ctr"), self.k
        )
        write_document(ADS_PERFORMANCE, ranked_df, self.folder)

    def result(self) -> DataFrame:
        return read_document(ADS_PERFORMANCE, self.folder)
