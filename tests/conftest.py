"""Shared fixtures: one local Spark session and the recruiting test tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from talentflow.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding the sf0.001 table set", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="talentflow-test-"))
    yield session


def table_set(name: str) -> str:
    """Folder of one table set under TEST_DATA_DIR; skips the test when it is absent."""
    folder = os.path.join(data_root(), name)
    if not os.path.isdir(folder):
        pytest.skip(f"table set {name} not present under TEST_DATA_DIR")
    return folder


@pytest.fixture(scope="session")
def small_folder() -> str:
    return table_set("sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return table_set("odd")
