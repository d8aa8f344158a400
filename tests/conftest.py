"""Shared fixtures, including the Spark session and the recorded datasets under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables, write_tables
from tickbars.operators.ordered import MAX_BLOCK_ROWS_KEY
from tickbars.session import build_session, setting

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared session in a DST-observing time zone far from UTC to expose time zone bugs."""
    session = build_session(
        "tickbars-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_blocks(spark):
    """Lower the block row limit so that even small periods count as too large for one task."""
    with setting(spark, MAX_BLOCK_ROWS_KEY, "40"):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def few_partitions(spark):
    """Reduce shuffle partitions, since each state partition writes several files per micro-batch regardless of size."""
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield
