import os

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.brute_force import PlainModel
from tonesift.models import release


@pytest.fixture(scope="session")
def spark():
    """Create a session with a non-UTC time zone and a non-UTF-8 charset to expose any dependence on either."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.extraJavaOptions", "-Dfile.encoding=US-ASCII")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.EDGE_CASE_TABLES | samples.RELEASE
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), samples.RELEASE)


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the generated, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def model(spark, awkward_dir):
    """Load the handcrafted production model, which scores "good" as positive and "bad" as negative."""
    return release.load_model(spark, awkward_dir)


@pytest.fixture(scope="session")
def plain_model(awkward_dir) -> PlainModel:
    return PlainModel(awkward_dir)
