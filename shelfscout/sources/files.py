"""Read and write small text files through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import threading
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A local file system rename overwrites its target, so serialize renames within an application.
_RENAME_LOCK = threading.Lock()


def make_staging_name(name: str | None = None) -> str:
    """Return a staging name that readers ignore, based on ``name`` or else a random UUID."""
    return f"_draft-{name or uuid.uuid4().hex}"


class AtomicFolder:
    """A directory whose entries are created atomically and never modified."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(self._path).toString()

    def exists(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._child(name))

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """List files and subdirectories, excluding hidden ones that Spark's readers ignore."""
        entry_names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return [name for name in entry_names if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the directory's total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Atomically create a file if it does not exist, and return whether it was created."""
        staging_name = make_staging_name()
        stream = self._files.create(self._child(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.release(staging_name, name)

    def release(self, staging_name: str, name: str) -> bool:
        """Rename a staged entry to ``name`` unless that exists; return whether it was renamed."""
        with _RENAME_LOCK:
            is_available = not self.exists(name)
            renamed = is_available and self._files.rename(
                self._child(staging_name), self._child(name)
            )
        if not renamed and not self.exists(name):
            raise OSError(f"Could not create {name} in {self.uri}.")
        return renamed

    def _child(self, name: str) -> JavaObject:
        return self._path_type(self._path, name)
