import pytest

from tests.odd_tables import write_edge_case_tables, write_tables
from tests.support import STRESS_CONF, data_dir, settings
from tillflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster with the optimising JIT compiler disabled.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def strained(spark):
    with settings(spark, STRESS_CONF):
        yield spark


@pytest.fixture(params=["spark", "strained"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd", "odd and split"])
def scenario(request):
    """Return a Spark session and a data directory for each test scenario."""
    session_fixture = "strained" if request.param == "odd and split" else "spark"
    dir_fixture = "sample_dir" if request.param == "sample" else "odd_dir"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        dir_fixture
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
