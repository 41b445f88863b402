"""Table maintenance without a full rebuild: incremental loads, upserts and compaction. Each job is safe to retry."""

import math
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, xxhash64

from zoneflow.operators import cleansing
from zoneflow.operators.joins import union_by_name, null_safe_anti_join
from zoneflow.operators.sieve import build_bloom_filter, split_by_bloom_filter
from zoneflow.operators.survivors import DedupRule
from zoneflow.scratch import keep, scratch_scope
from zoneflow.session import cached
from zoneflow.sources.cleansed_zone import CleansedZone
from zoneflow.sources.paths import LakePath, map_concurrently
from zoneflow.sources.table import Batch, Table

TARGET_FILE_BYTES = 64 << 20


def load_missing_days(table: Table, offered: DataFrame) -> set[str]:
    """Append the rows whose date partitions are missing from the table, and return the existing partition names."""
    table.recover()
    folders = table.folders()
    existing = {
        name
        for name, files in zip(
            folders, map_concurrently(LakePath.children, folders.values())
        )
        if files
    }
    table.append(offered.filter(~table.partition_name().isin(existing)))
    return existing


def merge_transactions(cleansed: CleansedZone, raw: DataFrame) -> None:
    """Upsert newly landed transactions. The result matches a full rebuild over the existing and new data."""
    with cached(cleansing.clean_transactions(raw)) as incoming:
        if incoming.count():
            merge_survivors(
                cleansed.table("transactions"),
                cleansing.TRANSACTION_DEDUP_RULE,
                incoming,
            )


@scratch_scope()
def merge_survivors(
    table: Table,
    rule: DedupRule,
    offered: DataFrame,
    search: Collection[str] | None = None,
    batch: Batch | None = None,
) -> None:
    """Upsert one row per key from ``offered``, replacing an existing row only if ``rule`` strictly prefers the new one.

    The existing row may be in any partition; pass ``search`` to limit which partitions are scanned. A retry may then
    miss keys inserted by the first attempt, so also pass ``batch`` to keep the call idempotent.
    Only partitions with updated keys are rewritten. Insert-only partitions have new files appended.
    Existing rows ruled out by a Bloom filter on the incoming keys are never shuffled.
    """
    table.recover()
    key_hash = xxhash64(*rule.key)
    _, candidates = split_by_bloom_filter(
        table.read(search), key_hash, build_bloom_filter(offered, key_hash)
    )
    old_versions = keep(candidates).select(*rule.key, rule.version().alias("old"))
    versions_by_key = (
        union_by_name(
            [offered.select(*rule.key, rule.version().alias("new")), old_versions]
        )
        .groupBy(*rule.key)
        .agg(F.min("new").alias("new"), F.min("old").alias("old"))
    )
    with cached(versions_by_key.filter("old IS NULL OR new < old")) as changes:
        upserts = changes.select(*rule.unpack("new"))
        updates = changes.filter("old IS NOT NULL")
        partitions_to_rewrite = table.partitions_of(
            updates.select(inline(array("new", "old")))
        )
        needs_rewrite = table.partition_name().isin(partitions_to_rewrite)

        def apply_upserts(existing: DataFrame) -> DataFrame:
            bloom_filter = build_bloom_filter(updates, key_hash)
            unaffected, _ = split_by_bloom_filter(existing, key_hash, bloom_filter)
            # Updated keys are a subset of incoming keys, so matches in searched partitions are already in candidates.
            unsearched = table.read(
                [] if search is None else partitions_to_rewrite.difference(search)
            )
            _, bloom_matches = split_by_bloom_filter(
                candidates.filter(needs_rewrite).unionByName(unsearched),
                key_hash,
                bloom_filter,
            )
            merged = null_safe_anti_join(bloom_matches, updates, rule.key).unionByName(
                upserts.filter(needs_rewrite)
            )
            return unaffected.unionByName(merged.hint("rebalance", table.partition))

        # Rewrite last, because it invalidates everything Spark has cached from this table.
        table.append(upserts.filter(~needs_rewrite), batch)
        replace(table, rebalance=False).update(partitions_to_rewrite, apply_upserts)


def refresh_log_days(cleansed: CleansedZone, raw: DataFrame) -> set[str]:
    """Merge new or late-arriving lines into the cleansed logs, and return the names of the rewritten partitions.

    Duplicates of a cleansed line always share its date, so no other partition needs to be read.
    """
    table = cleansed.table("logs")
    with cached(cleansing.prepare_logs(raw)) as incoming:
        partitions = table.partitions_of(incoming)
        table.update(
            partitions, lambda existing: existing.unionByName(incoming).distinct()
        )
    return partitions


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the small files in each partition, skipping partitions at or below their target file count.

    This replaces whole partition folders, so pause the table's other writers while it runs.
    """
    table.recover()
    target_file_counts = (
        (stats, math.ceil(stats.n_bytes / target_bytes))
        for stats in table.file_sizes().collect()
    )
    table.rewrite(
        {
            stats.name: n_files
            for stats, n_files in target_file_counts
            if stats.n_files > n_files
        }
    )
