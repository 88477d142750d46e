"""Shared fixtures for the Spark session and season datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from gatebook.plans.season import RawSeason
from gatebook.session import build_session
from tests import building

# Thousands of tiny jobs run faster without the optimizing JIT compiler and concurrent GC.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.ui.retainedExecutions": "10",
    }
    with build_session("local[*]", settings) as session:
        yield session


@pytest.fixture
def configure(spark):
    """Override the Spark session configuration for the duration of one test."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and auto broadcast joins so that small data stays distributed."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return building.write_feeds(
        tmp_path_factory.mktemp("awkward"), building.make_edge_case_season()
    )


@pytest.fixture(scope="session")
def tidy_dir(tmp_path_factory):
    return building.write_feeds(
        tmp_path_factory.mktemp("tidy"), building.make_valid_season()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return building.write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return RawSeason.open(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return RawSeason.open(spark, awkward_dir)
