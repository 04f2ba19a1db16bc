import itertools
from pathlib import Path

import pytest

from tests.support import get_sample_data_dir, write_dirty_tables, write_tables
from tickerloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session that mimics large tables: no auto broadcast or AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory):
    return write_dirty_tables(
        get_sample_data_dir("sf0.01"), tmp_path_factory.mktemp("rough")
    )


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes input tables to a new directory; omitted tables are empty."""
    counter = itertools.count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"input{next(counter)}", **rows_by_table
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
