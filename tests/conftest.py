"""Fixtures shared by all tests."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import sample_dir, start_test_session, write_sources


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    return start_test_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Directory of small source tables with nulls, duplicates, ties and boundary values."""
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def source_dir(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def target_dir(tmp_path):
    return str(tmp_path / "target")
