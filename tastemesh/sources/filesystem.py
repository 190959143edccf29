"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


class TemporaryFolder:
    """A new, uniquely named directory, deleted on application exit unless removed earlier."""

    def __init__(self, context: SparkContext, parent_dir: str):
        self.path = f"{parent_dir}/tastemesh-{uuid.uuid4().hex}"
        self._system, self._folder = _resolve_path(context, self.path)
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.cancelDeleteOnExit(self._folder)
        self._system.delete(self._folder, True)


def glob(context: SparkContext, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, path = _resolve_path(context, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def qualify_path(context: SparkContext, location: str) -> str:
    """Return the fully qualified path, with the scheme and host Spark would resolve it to."""
    fs, path = _resolve_path(context, location)
    return fs.makeQualified(path).toString()


def size(context: SparkContext, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _resolve_path(context, folder)
    return fs.getContentSummary(path).getLength()


def touch(context: SparkContext, file: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _resolve_path(context, file)
    fs.create(path, False).close()


def _resolve_path(
    context: SparkContext, location: str
) -> tuple[JavaObject, JavaObject]:
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
