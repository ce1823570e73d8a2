"""Shared fixtures: one local Spark session and scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shopstream.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="shopstream-tests-")
    session = build_session("local[*]", app_name="shopstream-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="shopstream-case-")
