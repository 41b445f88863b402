import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zoneflow.plans.lake import Lake
from zoneflow.session import build_session
from zoneflow.sources.landing import LandingFolder
from zoneflow.sources.paths import LakePath
from zoneflow.sources.snapshot import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "zoneflow-tests",
        {
            "spark.master": "local[4]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "2",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler, which does not pay off for many short tests.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a data lake snapshot of synthetic retail data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(LakePath(spark, tmp_path / "lake"))


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    """Return an empty landing folder whose own name would match the routing rule for ``ads``."""
    return LandingFolder(LakePath(spark, tmp_path / "uploads 100%"))


@pytest.fixture
def make_snapshot(spark, tmp_path):
    """Return a factory that writes a snapshot from lists of dicts. Omitted tables are empty, omitted columns null."""

    def write_snapshot(**tables: list[dict]) -> str:
        for name, schema in SCHEMAS.items():
            table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_snapshot
