import os

import pytest

from millwatch.operators.skew import SLICE_ROWS_SETTING
from millwatch.session import build_session
from millwatch.sources.warehouse import Warehouse
from tests.awkward_fleet import TABLES, write_edge_case_tables
from tests.building import append_data_file


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST and a fractional offset, to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def slice_rows(spark):
    """Yield a function that sets the row count threshold for skewed keys for the rest of the test."""
    yield lambda threshold: spark.conf.set(SLICE_ROWS_SETTING, str(threshold))
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for schema in TABLES:
        append_data_file(directory, schema, [])
    return str(directory)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, tmp_path / "warehouse")
