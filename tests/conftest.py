"""Shared fixtures: a local Spark session and the input datasets (books) for the jobs."""

import os
from pathlib import Path

import pytest

from duebook.sources.scratch import CHECKPOINT_SETTING
from tests.support.books import write_book
from tests.support.hostile import generate_adversarial_tables
from tests.support.sessions import create_cluster_like_session, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that plans queries on small tables as if they were very large."""
    return create_cluster_like_session(spark)


@pytest.fixture
def own_spark(spark, tmp_path):
    """Return a session with isolated configuration that writes scratch tables under ``tmp_path``."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    return session


@pytest.fixture
def every_row_sampled(monkeypatch):
    """Sample every row so that skewed keys can be detected in tables of a few hundred rows."""
    monkeypatch.setattr("duebook.operators.skew.SAMPLE_FRACTION", 1.0)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_book(tmp_path_factory) -> str:
    return write_book(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("empty"))
