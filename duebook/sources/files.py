"""Helpers for paths and small marker files, built on the Hadoop FileSystem API that Spark uses."""

import json
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def _get_jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents, unless it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def delete_on_exit(spark: SparkSession, path: str) -> Callable[[], bool]:
    """Register a temporary directory written by this application for deletion on exit.

    Returns a callback that deletes it immediately.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return lambda: file_system.delete(
        hadoop_path, True
    ) and file_system.cancelDeleteOnExit(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def count_parquet_rows(spark: SparkSession, path: str) -> int:
    """Read the row count from the footer of the Parquet file at the given URI."""
    open_input = _get_jvm_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
        _get_jvm_class(spark, "java.net.URI")(path)
    )
    input_file = open_input(hadoop_path, spark._jsc.hadoopConfiguration())
    with closing(
        _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        return reader.getRecordCount()


def read_first_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of the file at the given URI, decompressing it if needed."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
        _get_jvm_class(spark, "java.net.URI")(path)
    )
    codec_factory = _get_jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        return bytes(stream.readNBytes(max_bytes))


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small record as a JSON file, creating parent directories as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(json.dumps(record).encode()))


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a record from a JSON file, or return None if the file is missing or partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None
