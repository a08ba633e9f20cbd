"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly under `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [status.getPath().getName() for status in statuses]


def list_existing_children(
    spark: SparkSession, folder: str, names: list[str]
) -> list[str]:
    """Return the relative paths in `names` that exist under `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [name for name in names if fs.exists(hadoop_path.suffix(f"/{name}"))]


def glob_children(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `folder` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Raise if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
