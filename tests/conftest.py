import os

import pytest

from vicinal.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Skip the optimizing JIT compiler; the test tables are too small to benefit from it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("vicinal-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _tables(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def odd_data_dir():
    """Return the path of the optional dataset with nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(path := _tables("odd")):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast joins so small data shuffles as at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
