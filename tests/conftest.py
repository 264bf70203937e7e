"""Shared fixtures: one local Spark session and the test data folders.

The folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; tests that need it are skipped when
it is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from plumage.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plumage-test-ckpt-"))
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest scale of the test tables."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path
