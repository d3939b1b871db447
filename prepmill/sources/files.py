"""File operations on any file system Spark can access.

The driver uses the Hadoop API, like Spark's own readers. Python tasks have no JVM access and use Arrow instead.
This module never overwrites an existing file and only removes folders that it created.
"""

import json
import uuid
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

_READ_BYTES = 64 << 20


class FileInfo(NamedTuple):
    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_content_summary(spark: SparkSession, path: str) -> dict[str, int]:
    """Return a folder's recursive file count and total size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return {"files": summary.getFileCount(), "bytes": summary.getLength()}


def list_matching(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files and folders that match a glob pattern, sorted by path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(
        FileInfo(status.getPath().toString(), status.getLen()) for status in statuses
    )


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


class OwnedFolder:
    """A uniquely named folder in `parent` that this instance creates and can therefore safely remove."""

    def __init__(self, spark: SparkSession, parent: str, label: str = "prepmill"):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        create_folder(spark, self.path)
        self._system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_file(self, name: str) -> None:
        self._system.delete(self._location.suffix(f"/{name}"), False)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    folder = OwnedFolder(spark, parent)
    folder.remove_at_exit()
    return folder.path


def commit_staged(spark: SparkSession, staged: str, final: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, target = _resolve_hadoop_path(spark, final)
    if fs.exists(target):
        raise FileExistsError(final)
    if not fs.rename(_resolve_hadoop_path(spark, staged)[1], target):
        raise OSError(f"cannot rename {staged} to {final}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into memory, such as a model that tasks need in full."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return b"".join(iter(lambda: bytes(stream.readNBytes(_READ_BYTES)), b""))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, (json.dumps(value, indent=2, default=str) + "\n").encode())


def get_arrow_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a path from `qualify_path` to an Arrow file system and path, for use inside a Python task."""
    scheme, rest = path.split(":", 1)
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def has_arrow_file_system(path: str) -> bool:
    """Return whether Arrow has a file system for a path from `qualify_path`. Hadoop supports more schemes."""
    try:
        get_arrow_file_system(path)
    except (pyarrow.ArrowException, OSError):
        return False
    return True
