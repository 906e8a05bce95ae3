"""Shared Spark session and test data directory fixtures."""

import os

import pytest
from pyspark import SparkContext

from tests import made_up
from tests.compare import rows_of, run_sql
from trendlearn.runtime import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "trendlearn-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Tests run thousands of tiny jobs: cache generated code, skip verbose plans and checksums.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable partition coalescing and automatic broadcast joins to simulate a cluster workload."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def every_size_is_large(monkeypatch, as_on_a_cluster):
    """Lower the library's size thresholds so small datasets exercise the large-data code paths."""
    # NOTE: The FULL_VERSION_EVERY patch target needs updating to its new name, FULL_VERSION_EVERY.
    for name, value in {
        "operators.skew.HOT_KEY_ROWS": 5,
        "operators.skew.BROADCAST_BYTES": 0,
        "operators.neighbours.BROADCAST_BYTES": 0,
        "operators.tiles.BLOCK_BYTES": 16_000,
        "sources.tables.MAX_BATCH_BYTES": 1,
        "sources.versioned.FULL_VERSION_EVERY": 2,
    }.items():
        monkeypatch.setattr(f"trendlearn.{name}", value)


@pytest.fixture
def with_cores(monkeypatch):
    """Return a function that patches Spark's default parallelism for the rest of a test."""
    return lambda num_cores: monkeypatch.setattr(
        SparkContext, "defaultParallelism", num_cores
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory (8,000 log rows and 1,190 images)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rearranged_dir(sample_dir, tmp_path_factory):
    """Return a directory of the sample images and labels, reordered and split into three files each."""
    tables = {
        table_name: rows_of(
            run_sql(f"FROM {table_name} ORDER BY -image_id", sample_dir)
        )
        for table_name in ("digit_images", "digit_labels")
    }
    return made_up.write_tables(tmp_path_factory.mktemp("rearranged"), **tables)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, ties, hot keys and malformed text."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over sample data (default thresholds) and edge-case data (large-data code paths)."""
    if request.param == "awkward":
        request.getfixturevalue("every_size_is_large")
    return request.getfixturevalue(f"{request.param}_dir")
