"""One local Spark session for all tests."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

from coverline.session import build_session

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="coverline-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="coverline-test-"))
    yield session
    session.stop()
