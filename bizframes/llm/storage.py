"""Files in the session's shared folder, opened from tasks.

Spark has no writer for raw binary formats, so tasks write such files themselves through Arrow's
file systems (local or mounted folders, S3, GCS, HDFS). A file is written under an attempt's own
name and then moved into place, so a task that is retried or runs twice leaves one whole file.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs as pafs


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system and the path in it for a Hadoop-style URI or a plain path."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    for hadoop_scheme in ("s3a://", "s3n://"):
        if uri.startswith(hadoop_scheme):
            uri = "s3://" + uri[len(hadoop_scheme):]
    return pafs.FileSystem.from_uri(uri)


@contextmanager
def replacing_output(uri: str):
    """A binary output stream whose file appears at ``uri`` only when the block ends well."""
    fs, path = resolve(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(attempt) as out:
        yield out
    fs.move(attempt, path)


def read_range(uri: str, start: int, length: int) -> bytes:
    """``length`` bytes from ``start`` (fewer at the end of the file)."""
    fs, path = resolve(uri)
    with fs.open_input_file(path) as f:
        f.seek(start)
        return f.read(length)
