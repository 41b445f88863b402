"""Erasure: delete user data from both the raw and cleansed zones, so that a rebuild cannot restore it."""

from collections.abc import Collection
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from zoneflow.datasets import LOGS, SOCIAL_POSTS, TRANSACTIONS, USER_ACTIONS, Feed
from zoneflow.functions import log_lines
from zoneflow.functions.values import as_integer
from zoneflow.operators.cleansing import (
    of_known_users,
    parse_raw_rows,
    cleanse_with_bloom_filter,
)
from zoneflow.operators.joins import lookup_join, union_by_name
from zoneflow.operators.sieve import build_bloom_filter, split_by_bloom_filter
from zoneflow.plans.lake import Lake
from zoneflow.scratch import keep, scratch_scope, store
from zoneflow.session import run_in_parallel, create_small_dataframe
from zoneflow.sources.table import Table

# The feeds whose records belong to a user.
PERSONAL_DATA_FEEDS = (TRANSACTIONS, LOGS, SOCIAL_POSTS, USER_ACTIONS)


class ErasureResult(NamedTuple):
    dataset: str
    # Distinct users with deleted records, deleted raw records, and retained posts that had a mention removed.
    n_users: int
    n_deleted: int
    n_edited: int
    # Row counts in each zone after erasure.
    n_raw: int
    n_cleansed: int


def users_without_account(lake: Lake, accounts: DataFrame) -> DataFrame:
    """Return each ``user_id`` in the raw zone, including mentions, that has no matching ``id`` in ``accounts``."""
    user_refs = union_by_name(
        _get_user_references(lake.raw.table(feed).read(), feed).select("trace")
        for feed in PERSONAL_DATA_FEEDS
    )
    return (
        user_refs.distinct()
        .toDF("user_id")
        .join(accounts.selectExpr("id AS user_id"), "user_id", "left_anti")
    )


@scratch_scope()
def erase_users(lake: Lake, users: DataFrame) -> DataFrame:
    """Delete the records and mentions of each ``user_id``, and return one ``ErasureResult`` row per dataset.

    Null ids and the unknown-user placeholder identify no one and are ignored. Only affected date partitions are
    rewritten, and their old files are deleted. Each cleansed table ends up matching a full rebuild, so deduplication
    may keep a different version of a key. The job fails if either zone still references an erased user, for example
    in an unmigrated folder. Rerun the job if it is interrupted.

    Topics, the quarantine and live tables have their own retention and are not modified.
    """
    spark = lake.root.spark
    erased = store(
        of_known_users(users).selectExpr("bigint(user_id) AS trace").distinct(),
        "erased",
    )
    results = run_in_parallel(
        spark,
        [partial(_erase_from_feed, lake, feed, erased) for feed in PERSONAL_DATA_FEEDS],
    )
    schema = ", ".join(
        ["dataset string", *(f"{name} bigint" for name in ErasureResult._fields[1:])]
    )
    return create_small_dataframe(spark, results, schema)


@scratch_scope()
def _erase_from_feed(lake: Lake, feed: Feed, erased: DataFrame) -> ErasureResult:
    raw = lake.raw.table(feed)
    cleansed = lake.cleansed.table(feed.topic)
    raw.recover()
    records = raw.read()
    mentions_lookup = (
        store(_get_erased_mentions(records, erased), "mentions")
        if feed is SOCIAL_POSTS
        else None
    )
    _, candidates = _split_erasure_candidates(records, erased, mentions_lookup)
    affected = keep(candidates).filter("is_erased OR erased_mentions IS NOT NULL")
    n_users, n_deleted, n_edited, partitions = affected.agg(
        count_distinct(when(col("is_erased"), col("trace"))),
        count_if("is_erased"),
        count_if(~col("is_erased")),
        collect_set(raw.partition_name()),
    ).first()
    candidates = candidates.filter(raw.partition_name().isin(partitions))
    replace(raw, rebalance=False).update(
        partitions, lambda df: _apply_erasure(df, candidates, erased, mentions_lookup)
    )

    raw_to_verify = remaining = lake.raw.read(feed)
    if lake.cleansed.has(feed.topic):
        cleansed.recover()
        # The rebuild starts from the same parsed rows, so it shares one scan of the rewritten files with verification.
        raw_to_verify = keep(parse_raw_rows(feed.topic, remaining))
        rebuilt = cleanse_with_bloom_filter(feed.topic, remaining).filter("is_kept")
        # No staging copy is needed: after an interruption, a rerun detects these partitions as changed again.
        replace(cleansed, rebalance=False).overwrite_some(
            _find_changed_partitions(cleansed, rebuilt), rebuilt
        )
    counts = (
        _verify_erasure_and_count(df, feed, erased)
        for df in (raw_to_verify, cleansed.read())
    )
    return ErasureResult(feed.dataset, n_users, n_deleted, n_edited, *counts)


def _parse_user_id(df: DataFrame) -> Column:
    """Parse the user id of a raw or cleansed record the same way the cleaners do."""
    if "user_id" in df.columns:
        return as_integer(col("user_id").cast("string"))
    return log_lines.user_id(col("content"))


def _get_user_references(df: DataFrame, feed: Feed) -> DataFrame:
    """Explode each record into one row for its owner (``place`` 0) and one row per mentioned user."""
    mentions = [coalesce("mentions", array())] if feed is SOCIAL_POSTS else []
    return df.select(
        posexplode(concat(array(_parse_user_id(df)), *mentions)).alias("place", "trace")
    )


def _get_erased_mentions(posts: DataFrame, erased: DataFrame) -> DataFrame:
    """Map the hash (``list``) of each mentions array that contains erased users to its ``erased_mentions``."""
    _, candidates = split_by_bloom_filter(
        posts.select(
            _mentions_hash().alias("list"), explode("mentions").alias("trace")
        ),
        xxhash64("trace"),
        build_bloom_filter(erased, xxhash64("trace")),
    )
    return (
        candidates.join(erased, "trace")
        .groupBy("list")
        .agg(collect_set("trace").alias("erased_mentions"))
    )


def _split_erasure_candidates(
    df: DataFrame, erased: DataFrame, mentions_lookup: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definitely unaffected records, which are not shuffled, and erasure candidates.

    Candidates are annotated with an ``is_erased`` flag for their owner and with their ``erased_mentions``, if any.
    """
    unaffected, candidates = split_by_bloom_filter(
        df, xxhash64(_parse_user_id(df)), build_bloom_filter(erased, xxhash64("trace"))
    )
    if mentions_lookup is None:
        candidates = candidates.withColumn("erased_mentions", lit(None))
    else:
        unaffected, mention_candidates = split_by_bloom_filter(
            unaffected,
            xxhash64(_mentions_hash()),
            build_bloom_filter(mentions_lookup, xxhash64("list")),
        )
        candidates = lookup_join(
            candidates.union(mention_candidates).withColumn("list", _mentions_hash()),
            mentions_lookup,
            "list",
            "left",
        )
    candidates = candidates.withColumn("trace", _parse_user_id(df))
    flagged = candidates.join(
        erased.withColumn("is_erased", lit(True)), "trace", "left"
    )
    return unaffected, flagged.fillna({"is_erased": False})


def _mentions_hash() -> Column:
    return sha2(to_json("mentions"), 256)


def _apply_erasure(
    df: DataFrame,
    candidates: DataFrame,
    erased: DataFrame,
    mentions_lookup: DataFrame | None,
) -> DataFrame:
    """Return the records left after erasure, still clustered by date. ``candidates`` were split from ``df`` earlier."""
    unaffected, _ = _split_erasure_candidates(df, erased, mentions_lookup)
    retained = candidates.filter("NOT is_erased")
    if mentions_lookup is not None:
        remaining_mentions = (
            "filter(mentions, id -> array_contains(erased_mentions, id) IS NOT TRUE)"
        )
        retained = retained.withColumn("mentions", expr(remaining_mentions))
    return unaffected.unionByName(retained.select(*df.columns).hint("rebalance", "dt"))


def _find_changed_partitions(table: Table, expected: DataFrame) -> Collection[str]:
    """Return the partitions whose rows differ from ``expected``, using an order-independent checksum."""
    checksum = xxhash64(to_json(struct(*table.columns))).cast("decimal(38, 0)")
    date_col = table.partition
    checksums = expected.select(date_col, checksum.alias("sum")).union(
        table.read().select(date_col, -checksum)
    )
    return table.partitions_of(
        checksums.groupBy(date_col).agg(F.sum("sum").alias("sum")).filter("sum <> 0")
    )


def _verify_erasure_and_count(df: DataFrame, feed: Feed, erased: DataFrame) -> int:
    user_refs = _get_user_references(df, feed).join(
        erased.withColumn("is_erased", lit(True)), "trace", "left"
    )
    n_rows, n_remaining_refs = user_refs.agg(
        count_if(col("place") == 0), count("is_erased")
    ).first()
    if n_remaining_refs:
        raise RuntimeError(
            f"The {feed.dataset} still name erased users {n_remaining_refs} times."
        )
    return n_rows
