import os

import pytest

from roadpulse.session import build_session
from roadpulse.sources.warehouse import Warehouse
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            # A time zone with a half-hour offset and DST exposes any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "3g",
            # Tiny jobs run fastest with a fixed-size young generation and small memory pages.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folders"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def dirty_sample_dir():
    """Path to the sample with nulls and duplicate rows, falling back to the smallest sample."""
    return get_test_data_path(
        "odd" if os.path.isdir(get_test_data_path("odd")) else "sf0.001"
    )


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def periodic_dir(spark, tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("periodic"), **made_up.make_periodic_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
