"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory created by this library."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def new_staging_path(path: str) -> str:
    """Return a unique staging path next to ``path``, prefixed with an underscore so that readers ignore it."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{name}.{uuid.uuid4().hex}"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or directory ``draft`` to ``path``, which must not exist."""
    require_absent(spark, path)
    fs, source = resolve_hadoop_path(spark, draft)
    if not fs.rename(source, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"could not rename {draft} to {path}")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    staging_path = new_staging_path(path)
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    publish(spark, staging_path, path)


def publish_over(spark: SparkSession, draft: str, path: str) -> None:
    """Publish the staged file ``draft`` to ``path``, overwriting any existing file.

    On local disk and HDFS this is an atomic rename, so readers never see a partial file, even if the job fails.
    On other file systems the file is copied over the target, which is only as atomic as their uploads are.
    """
    (fs, source), (_, target) = resolve_hadoop_path(spark, draft), resolve_hadoop_path(
        spark, path
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if fs.isDirectory(target):
        raise IsADirectoryError(f"a folder is in the way of {path}")
    if fs.getScheme() == "file":
        # A checksum sidecar cannot be swapped atomically with its file, so move it only if the target has one.
        moves = [(source, target)]
        nio = spark._jvm.java.nio.file
        if fs.exists(fs.getChecksumFile(target)):
            moves.append((fs.getChecksumFile(source), fs.getChecksumFile(target)))
        for path_pair in moves:
            nio_paths = (
                fs.pathToFile(hadoop_path).toPath() for hadoop_path in path_pair
            )
            nio.Files.move(
                *nio_paths,
                _to_java_varargs(
                    spark, nio.CopyOption, nio.StandardCopyOption.ATOMIC_MOVE
                ),
            )
    elif fs.getScheme() == "hdfs":
        fs.rename(
            source,
            target,
            _to_java_varargs(
                spark, hadoop.Options.Rename, hadoop.Options.Rename.OVERWRITE
            ),
        )
    else:
        hadoop.FileUtil.copy(fs, source, fs, target, False, True, hadoop_conf)


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a :func:`new_staging_path` for ``path`` and delete anything left there on exit."""
    staging_path = new_staging_path(path)
    try:
        yield staging_path
    finally:
        delete_path(spark, staging_path)


def _to_java_varargs(
    spark: SparkSession, kind: JavaObject, option: JavaObject
) -> JavaObject:
    """Wrap ``option`` in a single-element Java array of type ``kind`` for a varargs call."""
    java_array = spark.sparkContext._gateway.new_array(kind, 1)
    java_array[0] = option
    return java_array
