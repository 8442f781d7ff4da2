"""Helpers for writing binary files to shared storage from tasks and reading them by offset.

Each task attempt writes to a unique file name and records it in a table that Spark commits.
Readers only open files listed in that table, so they never see orphaned files from failed or
speculative attempts.
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


def make_attempt_file_name(suffix: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():07}-{uuid.uuid4().hex}{suffix}"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)
