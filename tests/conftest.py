import os
from pathlib import Path

import pytest

from laudaria.plans.workspace import create_temp_database
from laudaria.queries.folder import DataFolder
from laudaria.session import get_or_create_session
from tests.support import awkward
from tests.support.fakes import FakeService


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="a folder under TEST_DATA_DIR to compare the queries on, instead of the usual ones",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data") or ["awkward", "sf0.01"]
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # Python workers import the library and the fake clients from the checkout.
    python_paths = [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
    session = get_or_create_session(
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            # Use a non-whole-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_root):
    return awkward.write_edge_case_dataset(
        tmp_path_factory.mktemp("awkward"), data_root / "sf0.001"
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_root):
    return awkward.write_empty_dataset(
        tmp_path_factory.mktemp("empty"), data_root / "sf0.001"
    )


@pytest.fixture
def data_dir(request, data_root):
    is_generated = request.param in ("awkward", "empty")
    return (
        request.getfixturevalue(f"{request.param}_dir")
        if is_generated
        else f"{data_root}/{request.param}"
    )


@pytest.fixture(scope="session")
def small(spark, data_root):
    return DataFolder(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="session")
def template(small):
    return small.template()


@pytest.fixture(scope="session")
def vocabulary(small):
    return small.vocabulary()


@pytest.fixture(scope="session")
def endpoint(small):
    return small.endpoint()


@pytest.fixture
def table(spark):
    return f"{create_temp_database(spark)}.resultados"


@pytest.fixture
def service(tmp_path_factory):
    return FakeService(tmp_path_factory.mktemp("requests"))
