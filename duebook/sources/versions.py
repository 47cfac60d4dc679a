"""Atomic writes on a plain file system, without renames or deletes.

Each write goes to a new subdirectory of its table and is committed by a marker of the same name in
``_finished``. Failed writes are never visible to readers and leave existing data unchanged.
Concurrent writes to the same table are not supported.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from duebook.sources.files import join_path, list_names, write_json

_COMMIT_MARKER_DIR = "_finished"


@dataclass(frozen=True)
class Version:
    """A committed table version: its sequence number, writer-supplied label and data directory."""

    sequence: int
    label: str
    folder: str


def list_committed_versions(spark: SparkSession, table_dir: str) -> list[Version]:
    """Return the committed versions of a table, oldest first."""
    markers = [
        name.partition("+")
        for name in list_names(spark, join_path(table_dir, _COMMIT_MARKER_DIR))
    ]
    return [
        Version(sequence, unquote(label), join_path(table_dir, name))
        for sequence, (name, _, label) in enumerate(markers)
    ]


def commit_version(
    spark: SparkSession,
    table_dir: str,
    label: str,
    write_fn: Callable[[Version], object],
) -> Version:
    """Call ``write_fn`` to populate a new version's directory, then write its commit marker."""
    sequence = len(list_committed_versions(spark, table_dir))
    name = f"{sequence:08d}-{uuid.uuid4().hex[:8]}"
    version = Version(sequence, label, join_path(table_dir, name))
    write_fn(version)
    if len(list_committed_versions(spark, table_dir)) != sequence:
        raise RuntimeError(
            f"Another writer changed {table_dir} during this write, which was not kept."
        )
    write_json(
        spark,
        join_path(table_dir, _COMMIT_MARKER_DIR, f"{name}+{quote(label, safe='')}"),
        {},
    )
    return version
