"""Fixtures for the corpus operators."""

import pytest

from duebook.llm.shards import TASK_MEMORY_SETTING


@pytest.fixture
def small_shards(spark):
    """Lower the task memory budget so that a corpus of a few hundred texts spans many shards."""
    spark.conf.set(TASK_MEMORY_SETTING, "3")
    yield
    spark.conf.unset(TASK_MEMORY_SETTING)
