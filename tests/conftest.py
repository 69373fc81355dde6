from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from streamgauge.session import build_session, conf_overrides
from streamgauge.sources.catalog import get_user_schema_name
from streamgauge.sources.files import Location
from streamgauge.sources.schemas import SCHEMAS
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import add_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session with a half-hour UTC offset and DST, to catch time-zone-dependent results."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def own_schema(spark: SparkSession) -> Iterator[str]:
    """Yield the user's schema name and restore the current database on teardown."""
    original_database = spark.catalog.currentDatabase()
    yield get_user_schema_name(spark)
    spark.catalog.setCurrentDatabase(original_database)


@pytest.fixture
def nothing_fits_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the join strategies used for large tables."""
    with conf_overrides(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to realistic tables that are large enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small edge-case tables, each split across two files."""
    base_dir = tmp_path_factory.mktemp("awkward")
    tables = generate_edge_case_tables(seed=1)
    for file_index in (0, 1):
        add_rows(
            base_dir, **{name: rows[file_index::2] for name, rows in tables.items()}
        )
    return str(base_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table exists but is empty."""
    return add_rows(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def data_dir(tmp_path: Path) -> Path:
    """Path to a data directory for the test to populate."""
    return tmp_path / "data"


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def folder(spark: SparkSession, output_dir: str) -> Location:
    return Location(spark, output_dir)
