"""Raw file I/O from Spark tasks, for formats that Spark has no reader or writer for."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from hirefunnel.storage.paths import SharedPath


def require_empty_folder(spark: SparkSession, folder: str) -> SharedPath:
    """Return the folder as a fully qualified path. It must be new or empty, as existing output is never overwritten."""
    path = SharedPath(spark, folder)
    if path.names():
        raise FileExistsError(f"{path} is not empty")
    return path


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites its earlier output."""
    filesystem, path = _resolve_filesystem(uri)
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, which is not percent-encoded and may use s3a or s3n."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))
