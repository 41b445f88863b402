"""The data lake layout under a single root folder, and the end-to-end pipeline."""

from dataclasses import dataclass

from zoneflow.plans import cleanse, publish, report
from zoneflow.sources.cleansed_zone import CleansedZone
from zoneflow.sources.landing import LandingFolder
from zoneflow.sources.paths import LakePath
from zoneflow.sources.raw_zone import RawZone
from zoneflow.sources.table import Table
from zoneflow.sources.topics import FolderTopics, KafkaTopics, Topics
from zoneflow.streaming.ingest import Consumer


@dataclass(frozen=True)
class Lake:
    """Storage locations for each pipeline stage. Topics are file-backed unless ``kafka_servers`` is set."""

    root: LakePath
    cleansed_format: str = "parquet"
    kafka_servers: str | None = None

    @property
    def topics(self) -> Topics:
        if self.kafka_servers:
            return KafkaTopics(self.root.spark, self.kafka_servers)
        return FolderTopics(self.root / "topics")

    @property
    def raw(self) -> RawZone:
        return RawZone(self.root / "raw_zone")

    @property
    def cleansed(self) -> CleansedZone:
        return CleansedZone(self.root / "cleansed_zone", self.cleansed_format)

    @property
    def reports(self) -> LakePath:
        return self.root / "reports"

    @property
    def manifest(self) -> Table:
        return publish.manifest_table(self.root / "published_files")

    @property
    def consumer(self) -> Consumer:
        return Consumer(self.stream_folder("consumer"), self.raw)

    def stream_folder(self, name: str) -> LakePath:
        return self.root / "streams" / name


def run_pipeline(landing: LandingFolder, lake: Lake) -> list[str]:
    """Run the publish, land, cleanse and report stages, and return the names of failed datasets and reports.

    The first two stages checkpoint their progress and the last two overwrite their output, so the pipeline
    is safe to rerun on a schedule or after an interruption at any point.
    """
    publish.publish_changes(landing, lake.topics, lake.manifest)
    lake.consumer.follow(lake.topics).awaitTermination()
    failed = cleanse.failed_datasets(
        cleanse.rebuild_zone(lake.raw, lake.cleansed, read_back=False)
    )
    return failed + report.export_reports(lake.cleansed, lake.reports)
