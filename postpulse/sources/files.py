"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can write to."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on the local file system, including mounts."""
    fs, _ = _resolve_path(spark, path)
    return fs.getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, with scheme and host, that resolves identically on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        path.rpartition("/")[2]
        for path in _get_status_paths(spark, fs.listStatus(hadoop_path))
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_entries(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return the relative path components of each entry under `folder` that matches a glob such as "*/_SUCCESS"."""
    fs, glob_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    return [
        path.split("/")[-depth:]
        for path in _get_status_paths(spark, fs.globStatus(glob_path))
    ]


def _get_status_paths(spark: SparkSession, statuses) -> list[str]:
    """Fetch the paths from the JVM as one string, since a Py4J call per entry takes seconds on large listings."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_write_incomplete(entry_names: list[str]) -> bool:
    """Return whether a folder's entries indicate a running or aborted write, which leaves a temporary subfolder."""
    return SUCCESS_MARKER not in entry_names and any(
        name.startswith("_") for name in entry_names
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_path(spark, source)
    if not fs.rename(source_path, spark._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {source} to {target}")


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the path of a new hidden staging folder, which is deleted on exit unless it was published."""
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging
    finally:
        remove_owned_folder(spark, staging)


def publish(spark: SparkSession, staging: str, folder: str) -> bool:
    """Rename `staging` to `folder`. If jobs race, one succeeds; the rest get False and keep their staging folders."""
    if exists(spark, folder):
        return False
    move(spark, staging, folder)
    # If another job published between the existence check and the rename, our folder is now nested inside theirs.
    nested_path = f"{folder}/{staging.rpartition('/')[2]}"
    if exists(spark, nested_path):
        move(spark, nested_path, staging)
        return False
    return True


@contextmanager
def appearing_as(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder and publish it as `folder` on success. Raise FileExistsError if `folder` exists."""
    with staging_folder(spark, folder.rpartition("/")[0]) as staging:
        yield staging
        if not publish(spark, staging, folder):
            raise FileExistsError(f"another job has written {folder} meanwhile")
