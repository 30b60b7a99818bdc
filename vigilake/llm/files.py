"""Direct binary file I/O from Spark tasks, in a folder shared by all executors.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits the
rows of one successful attempt per task, and these form the folder's index. Readers only open
indexed files, so orphaned files from a lost executor are ignored and need no deleting or renaming.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def create_task_file(
    folder: str, file_index: int, suffix: str
) -> tuple[str, pa.NativeFile]:
    """Create a file and return its name and output stream. Names sort by partition, then index."""
    name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}{suffix}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return name, filesystem.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow filesystem and path."""
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", folder)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
