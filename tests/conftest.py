from pathlib import Path

import pytest

from giftloom.plans.workspace import Workspace
from giftloom.sources.folders import Folder
from giftloom.sources.inputs import Inputs
from tests.awkward import split_feeds_randomly, write_edge_case_tables
from tests.support import sample_data_dir, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def small(spark):
    return Inputs(spark, sample_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark):
    return Inputs(spark, sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, small, tmp_path_factory):
    return write_edge_case_tables(
        spark, Path(small.folder), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def scattered(awkward, tmp_path_factory):
    return split_feeds_randomly(awkward, tmp_path_factory.mktemp("scattered"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
