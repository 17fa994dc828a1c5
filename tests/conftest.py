"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` (and
``odd``, a small copy of the tables with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def tables() -> dict[str, str]:
    root = data_root()
    return {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "odd")}


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the checkout.
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    if REPO not in sys.path:
        sys.path.insert(0, REPO)
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("wardstat-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardstat-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's files, under the session's checkpoint folder."""
    from wardstat.sources import shared_dir

    return shared_dir(spark, "test")
