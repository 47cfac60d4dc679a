"""Scratch storage under ``spark.checkpoint.dir`` that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.files import delete_on_exit, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark chooses broadcast joins by file size, so highly repetitive join inputs should be written
# uncompressed. Otherwise Spark would greatly underestimate their in-memory size.
UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}

# Callbacks that delete the tables written in this thread's innermost ``materialize_result`` call.
_cleanup_callbacks: ContextVar[list[Callable[[], bool]]] = ContextVar("removals")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return join_path(
        _get_scratch_root(spark), "duebook", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, computing it once and truncating its lineage.

    The table is kept until the application exits, unless it is an intermediate step within
    ``materialize_result``. ``options`` are passed to the Parquet writer.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.options(**(options or {})).parquet(path)
    cleanup = delete_on_exit(df.sparkSession, path)
    _cleanup_callbacks.get([]).append(cleanup)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(
    build_fn: Callable[[], DataFrame], options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate scratch tables it wrote.

    Existing tables are unaffected. Other DataFrames created by ``build_fn`` must not be used afterwards.
    """
    callbacks = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        df = build_fn()
    finally:
        _cleanup_callbacks.reset(token)
    result_df = materialize(df, options)
    for cleanup in callbacks:
        cleanup()
    return result_df
