"""File utilities for any Hadoop-compatible file system."""

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from placefill.errors import OutputError


@dataclass(frozen=True)
class FileEntry:
    """A file or subdirectory in a directory listing."""

    path: str
    size: int

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


class HadoopPath:
    """A path on a local disk, HDFS or an object store, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it for files under this path."""
        return self._system.makeQualified(self._handle).toString()

    def holds(self, qualified_path: str) -> bool:
        """Return whether ``qualified_path`` is this path or one of its descendants."""
        return f"{plain(qualified_path)}/".startswith(f"{plain(self.qualified())}/")

    def entries(self, pattern: str | None = None) -> list[FileEntry]:
        """List the entries matching a glob pattern, sorted by name. Without a pattern, a file lists itself."""
        if not self.exists():
            return []
        filters = (
            [self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)]
            if pattern
            else []
        )
        statuses = self._system.listStatus(self._handle, *filters)
        entries = (
            FileEntry(status.getPath().toString(), status.getLen())
            for status in statuses
        )
        return sorted(entries, key=lambda entry: entry.name)

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        stream = self._system.create(self._handle, True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def publish_text(self, content: str) -> None:
        """Create the file atomically by renaming a temporary file. The target must not already exist."""
        parent_dir, name = posixpath.split(self.path)
        temp_file = HadoopPath(
            self._spark, posixpath.join(parent_dir, f".{name}.{uuid.uuid4().hex}")
        )
        temp_file.write_text(content)
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            raise OutputError(
                f"Could not publish {self.path}; is another job writing there?"
            )


def plain(qualified_path: str) -> str:
    """Normalize a qualified path so that 'file:///a' and 'file:/a' compare equal."""
    return qualified_path.replace(":///", ":/", 1)
