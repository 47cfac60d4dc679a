"""Fault injection helpers that simulate a crash just before or after a delivery is committed."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest

from duebook.sources.files import write_json


@contextmanager
def _crash_at_commit(table: str, *, marker_is_written: bool) -> Iterator[None]:
    def write_json_with_failure(spark, path, record):
        should_fail = f"/{table}/" in path
        if marker_is_written or not should_fail:
            write_json(spark, path, record)
        if should_fail:
            raise OSError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr("duebook.sources.versions.write_json", write_json_with_failure)
        yield


def crash_before_commit(table: str) -> AbstractContextManager:
    """Inject and expect a failure after rows are written to ``table`` but before the commit marker is."""
    return _crash_at_commit(table, marker_is_written=False)


def crash_after_commit(table: str) -> AbstractContextManager:
    """Inject and expect a failure after a delivery is committed to ``table`` but before the call returns."""
    return _crash_at_commit(table, marker_is_written=True)
