"""Helpers for accessing small files on any Hadoop file system configured in Spark."""

from __future__ import annotations

import json
from contextlib import closing
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

_PUBLISH_LOCK = Lock()


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each data file's path, size and modification time without opening it."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(
        *[f"_metadata.file_{x}" for x in ("path", "size", "modification_time")]
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when a data file at or under ``path`` is added or rewritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        metadata = status.getLen(), status.getModificationTime()
    else:
        metadata = (
            list_data_files(spark, path).agg(count("*"), bit_xor(xxhash64("*"))).first()
        )
    return f"{status.getPath().toString()} {tuple(metadata)}"


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next unused version path, so the previous version stays usable during a write."""
    versions = [int(name) for name in list_names(spark, folder) if name.isdecimal()]
    return join(folder, f"{max(versions, default=0) + 1:06}")


def latest_version_path(spark: SparkSession, folder: str, marker: str) -> str | None:
    """Return the latest version path that contains the commit ``marker`` file, or None."""
    version_paths = [
        join(folder, name) for name in list_names(spark, folder) if name.isdecimal()
    ]
    return next(
        (path for path in reversed(version_paths) if exists(spark, join(path, marker))),
        None,
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file atomically."""
    write_bytes(spark, path, json.dumps(content).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    # On a local file system, rename would overwrite an existing file.
    with _PUBLISH_LOCK:
        published = not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
    if not published:
        fs.delete(temp_path, False)
        raise FileExistsError(f"could not publish {path}; is another job writing it?")


def overwrite_json(spark: SparkSession, path: str, content: Any) -> None:
    """Overwrite a JSON file in place. Not atomic: callers must be able to retry a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


class OwnedFolder:
    """A uniquely named folder that the current run creates and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = join(parent, self.name)
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self, first: str | None = None) -> None:
        """Delete the folder recursively, starting with the file ``first`` if given.

        Pass the commit marker as ``first`` so an interrupted delete cannot leave partial data
        that appears committed.
        """
        if first:
            self._system.delete(self._location.suffix(f"/{first}"), False)
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the Spark application ends."""
        self._system.deleteOnExit(self._location)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
