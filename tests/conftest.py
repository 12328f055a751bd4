"""The session and the data that tests share. `TEST_DATA_DIR` holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from marginflow.session import local_session
from marginflow.sources.warehouse import Warehouse
from tests.untidy import write_dirty_copy


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def untidy(small, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("untidy")
    write_dirty_copy(small, output_dir)
    return str(output_dir)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
