import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from docferry import Database, build_session
from tests.awkward import write_edge_case_database

# Every Hypothesis example runs Spark jobs, so generate only a few and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a case-insensitive, non-UTC session, since the library must not rely on case sensitivity or UTC."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.caseSensitive": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("docferry-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def empty_cache(spark):
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_database(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case database directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(spark, tmp_path):
    """Return an empty database."""
    return Database(spark, str(tmp_path / "shop"))
