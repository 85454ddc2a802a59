from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from habitmill import Store
from habitmill.runtime import unique_name
from tests.rows import write_edge_case_logs, write_logs
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, unique_name("test"), str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_logs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_logs(tmp_path_factory.mktemp("empty"))
