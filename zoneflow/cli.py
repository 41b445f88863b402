"""Run data lake jobs from the command line, directly or through spark-submit."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from zoneflow.datasets import EXPORT_TYPES
from zoneflow.operators.ranking import TOP_K
from zoneflow.plans import cleanse, erase, land, maintain, migrate, publish, report
from zoneflow.plans.lake import Lake, run_pipeline
from zoneflow.queries.catalog import QUERIES
from zoneflow.session import build_session, tune
from zoneflow.sources.cleansed_zone import FORMATS
from zoneflow.sources.exports import read_export
from zoneflow.sources.landing import LandingFolder
from zoneflow.sources.old_raw_zone import OldRawZone
from zoneflow.sources.paths import LakePath
from zoneflow.streaming.ingest import ReplayDeduplicator, Watcher
from zoneflow.streaming.latency import LiveLatencyWindows, LiveUserResponseTimes
from zoneflow.streaming.survivors import (
    LiveAdsPerformance,
    LiveHashtagCounts,
    LiveTopProducts,
    LiveTransactions,
)
from zoneflow.streaming.visits import LivePurchaseMatches, LiveSessions

LIVE_TABLES = {
    "transactions": LiveTransactions,
    "top-products": LiveTopProducts,
    "ads-performance": LiveAdsPerformance,
    "response-times": LiveUserResponseTimes,
    "latency-windows": LiveLatencyWindows,
    "hashtags": LiveHashtagCounts,
    "sessions": LiveSessions,
    "purchase-matches": LivePurchaseMatches,
    "without-replays": ReplayDeduplicator,
}


def _get_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(LakePath(spark, args.lake), args.format, args.kafka)


def _get_landing_folder(spark: SparkSession, args: Namespace) -> LandingFolder:
    return LandingFolder(LakePath(spark, args.landing))


def _run(spark: SparkSession, args: Namespace) -> list[str]:
    """Run the full pipeline, from new and modified landing files to reports."""
    return run_pipeline(_get_landing_folder(spark, args), _get_lake(spark, args))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish the top-level files in the landing folder."""
    publish.backfill(_get_landing_folder(spark, args), _get_lake(spark, args).topics)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the specified landing files."""
    publish.publish_files(
        _get_landing_folder(spark, args),
        args.paths,
        _get_lake(spark, args).topics,
        args.topic,
    )


def _publish_changes(spark: SparkSession, args: Namespace) -> None:
    """Publish every landing file that is new or modified since the last scan."""
    lake = _get_lake(spark, args)
    publish.publish_changes(
        _get_landing_folder(spark, args), lake.topics, lake.manifest
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Watch the landing folder and publish files as they are created or modified."""
    lake = _get_lake(spark, args)
    Watcher(_get_landing_folder(spark, args), lake.topics, lake.manifest).start(
        args.every
    ).awaitTermination()


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Ingest messages from the topics into the raw zone."""
    lake = _get_lake(spark, args)
    lake.consumer.follow(lake.topics, args.every).awaitTermination()


def _resend(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined messages where possible and republish them."""
    lake = _get_lake(spark, args)
    land.resend_repaired(lake.raw, lake.topics)


def _cleanse(spark: SparkSession, args: Namespace) -> list[str]:
    """Rebuild cleansed tables from the raw zone."""
    lake = _get_lake(spark, args)
    results_df = cleanse.rebuild_zone(
        lake.raw, lake.cleansed, args.datasets or cleanse.REPORT_DATASETS
    )
    results_df.show()
    return cleanse.failed_datasets(results_df)


def _cleanse_export(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the cleansed products, users or user actions table from its CSV export."""
    cleanse.overwrite_if_nonempty(
        read_export(_get_landing_folder(spark, args), args.dataset),
        _get_lake(spark, args).cleansed,
        args.dataset,
    )


def _report(spark: SparkSession, args: Namespace) -> list[str]:
    """Write the three reports as JSON documents."""
    lake = _get_lake(spark, args)
    return report.export_reports(lake.cleansed, lake.reports, args.top)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of a raw dataset. Pause the consumer first."""
    maintain.compact(_get_lake(spark, args).raw.table(cleanse.RAW_FEEDS[args.dataset]))


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a legacy raw zone into the lake's raw zone. Pause the consumer first."""
    migrate.Migration(
        OldRawZone(LakePath(spark, args.old)), _get_lake(spark, args).raw
    ).run().show()


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users from the raw and cleansed zones. Pause the consumer first."""
    erase.erase_users(_get_lake(spark, args), spark.read.parquet(args.users)).show()


def _live(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming table under LAKE/streams from the topics."""
    lake = _get_lake(spark, args)
    LIVE_TABLES[args.table](lake.stream_folder(args.table)).follow(
        lake.topics, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a snapshot."""
    result_df = QUERIES[args.name].run(spark, args.snapshot)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=80)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("zoneflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    landing_parser, lake_parser, stream_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    landing_parser.add_argument(
        "--landing",
        required=True,
        help="the folder that upstream systems drop files into",
    )
    lake_parser.add_argument(
        "--lake",
        required=True,
        help="the folder that holds the zones, reports and progress",
    )
    lake_parser.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="the file format of the cleansed zone",
    )
    lake_parser.add_argument(
        "--kafka", metavar="SERVERS", help="use these brokers instead of LAKE/topics"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, stop when caught up",
    )

    def add_command(
        name: str, job: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("run", _run, landing_parser, lake_parser)
    add_command("backfill", _backfill, landing_parser, lake_parser)
    publish_parser = add_command("publish", _publish, landing_parser, lake_parser)
    publish_parser.add_argument(
        "paths", nargs="+", help="relative to the landing folder"
    )
    publish_parser.add_argument(
        "--topic", help="send to this topic, whatever the routes say"
    )
    add_command("publish-changes", _publish_changes, landing_parser, lake_parser)
    add_command("watch", _watch, landing_parser, lake_parser, stream_parser)
    add_command("consume", _consume, lake_parser, stream_parser)
    add_command("resend", _resend, lake_parser)
    add_command("cleanse", _cleanse, lake_parser).add_argument(
        "datasets", nargs="*", choices=cleanse.RAW_FEEDS
    )
    add_command(
        "cleanse-export", _cleanse_export, landing_parser, lake_parser
    ).add_argument("dataset", choices=EXPORT_TYPES)
    add_command("report", _report, lake_parser).add_argument(
        "--top", type=int, default=TOP_K, help="lines per report"
    )
    add_command("compact", _compact, lake_parser).add_argument(
        "dataset", choices=cleanse.RAW_FEEDS
    )
    add_command("migrate", _migrate, lake_parser).add_argument(
        "old", help="the older raw zone, which is left as it is"
    )
    add_command("erase", _erase, lake_parser).add_argument(
        "users", help="a Parquet table with a column user_id"
    )
    add_command("live", _live, lake_parser, stream_parser).add_argument(
        "table", choices=LIVE_TABLES
    )
    query_subparsers = add_command("query", _query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in QUERIES.items():
        query_parser = query_subparsers.add_parser(
            name, help=query.run.__doc__, description=query.run.__doc__
        )
        query_parser.add_argument("snapshot", help="a folder of Parquet tables")
        query_parser.add_argument(
            "--out",
            help="write the result to this new folder instead of showing its first rows",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if any dataset or report failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    active_session = SparkSession.getActiveSession()
    failures = args.job(
        tune(active_session) if active_session else build_session(), args
    )
    return 1 if failures else 0
