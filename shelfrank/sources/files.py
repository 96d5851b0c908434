"""File system operations used by saved tables, for any file system that Spark supports."""

from contextlib import closing

from pyarrow import fs
from pyspark.sql import SparkSession

_PYARROW_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")


def open_task_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a `Files.for_tasks` URI; tasks have no JVM access."""
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class Files:
    """Wrapper around the Hadoop file system that contains `root`. Does not expose a delete operation."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path, as reported by Spark's readers."""
        return self._system.makeQualified(self._path(path)).toString()

    def for_tasks(self, path: str) -> str:
        """Resolve a Spark path to a URI that Python tasks can open.

        The default file system and mount tables are resolved here; otherwise a task would treat the path
        as local to its executor. Raises `ValueError` if PyArrow does not support the file system.
        """
        ancestor = self._system.makeQualified(self._path(path))
        suffix = ""
        while not self._system.exists(ancestor) and ancestor.getParent() is not None:
            ancestor, suffix = ancestor.getParent(), f"/{ancestor.getName()}{suffix}"
        resolved = self._system.resolvePath(ancestor)
        if resolved.toUri().getScheme() not in _PYARROW_SCHEMES:
            raise ValueError(
                f"Tasks cannot open {resolved.toString()}; use one of {', '.join(_PYARROW_SCHEMES)}."
            )
        return resolved.toString().rstrip("/") + suffix

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether `path` is a directory."""
        return self._system.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """List the entry names directly under `folder`, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def mark(self, path: str) -> None:
        """Create an empty marker file; fails if it already exists."""
        self._system.create(self._path(path), False).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file; fails if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint that changes when files under `path` are added or replaced."""
        hadoop_path = self._path(path)
        summary = self._system.getContentSummary(hadoop_path)
        modified_at = self._system.getFileStatus(hadoop_path).getModificationTime()
        return f"{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
