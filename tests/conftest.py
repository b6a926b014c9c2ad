import os

import pytest

from pinproof.session import build_session
from tests import odd_tables
from tests.builders import read_rows, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--all-tables",
        action="store_true",
        help="also run each query on the sample rows alone and on the odd rows alone",
    )


def pytest_generate_tests(metafunc):
    if "any_dir" in metafunc.fixturenames:
        dir_fixtures = ["mixed_dir", "empty_dir"]
        if metafunc.config.getoption("--all-tables", False):
            dir_fixtures += ["data_dir", "odd_dir"]
        metafunc.parametrize("any_dir", dir_fixtures, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny jobs, so limit UI history and compilation overhead.
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "10",
            "spark.ui.retainedStages": "10",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
            ),
        }
    )


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, data_dir):
    """Data directory containing the sample tables with edge-case rows appended."""
    tables = {
        name: read_rows(data_dir, name) + rows
        for name, rows in odd_tables.build().items()
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def any_dir(request):
    return request.getfixturevalue(request.param)
