"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.brute_force import Corpus
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import NO_BROADCAST_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Allow one retry per task, as on a cluster, so that tests can inject task failures.
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd tables"), make_edge_case_tables())


@pytest.fixture(params=["small_tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small", "odd", "odd without broadcasts"])
def scenario(request, spark, small_tables, odd_tables):
    """Yield a table directory and its brute-force corpus for each vector lookup strategy."""
    tables_dir = small_tables if request.param == "small" else odd_tables
    with settings(spark, NO_BROADCAST_CONF if "without" in request.param else {}):
        yield tables_dir, Corpus.load(tables_dir)
