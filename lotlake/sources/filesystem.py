"""Driver-side file system helpers, built on the Hadoop API so that they work with any lake location."""

import json
from collections.abc import Iterable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its warehouse directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def filter_existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the ``paths`` that exist."""
    path_class = _get_hadoop_path_class(spark)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_pairs = ((path, path_class(path)) for path in paths)
    return [
        path
        for path, hadoop_path in path_pairs
        if hadoop_path.getFileSystem(hadoop_conf).exists(hadoop_path)
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_folder_size(spark: SparkSession, folder: str) -> int | None:
    """Return the size of a directory in bytes, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength()
        if fs.exists(hadoop_path)
        else None
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move any files remaining in ``source`` into the ``target`` directory."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path)
    path_class = _get_hadoop_path_class(spark)
    for file in (status.getPath() for status in fs.listStatus(path_class(source))):
        if not fs.rename(file, path_class(target_path, file.getName())):
            raise OSError(f"cannot move {file} to {target}")


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_control_file(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value to a small JSON control file, failing if it already exists."""
    create(spark, path, json.dumps(value).encode() + b"\n")


def read_control_files(spark: SparkSession, pattern: str) -> dict[str, Any]:
    """Parse the control files that match a pattern, keyed by path. Skip truncated or concurrently deleted files."""
    control_files = {}
    for path in glob_paths(spark, pattern):
        try:
            content = _read_bytes(spark, path)
        except Py4JJavaError:
            if filter_existing_paths(spark, [path]):
                raise
            continue
        if content.endswith(b"\n"):
            control_files[path] = json.loads(content)
    return control_files


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths that the running job created."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
