"""File operations that the DataFrame API lacks, built on the Hadoop FileSystem API so that any URI works."""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on storage shared by the whole cluster. Intended for small metadata only."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        child = copy(self)
        child._path = self._new_path(self._path, name)
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def shares_file_system(self, other: SharedPath) -> bool:
        return self._fs.getUri().equals(other._fs.getUri())

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield the path, size and modification time (ms) of the file, or of every file under the directory."""
        stack = [self._path]
        while stack:
            for entry in self._fs.listStatus(stack.pop()):
                if entry.isDirectory():
                    stack.append(entry.getPath())
                else:
                    yield entry.getPath().toString(), entry.getLen(), entry.getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._path.suffix(f".{uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def copy(self, target: SharedPath) -> SharedPath:
        """Copy a small file to a new path and return that path."""
        file_util = self._spark._jvm.org.apache.hadoop.fs.FileUtil
        file_util.copy(
            self._fs,
            self._path,
            target._fs,
            target._path,
            False,
            False,
            self._fs.getConf(),
        )
        return target

    def replace(self, target: SharedPath) -> None:
        """Move this file to ``target``, overwriting it atomically where the file system supports that."""
        self._fs.mkdirs(target._path.getParent())
        if self._fs.getUri().getScheme() == "file":
            # The raw local file system overwrites on rename and does not move the checksum file.
            local_fs = self._spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
                self._fs.getConf()
            ).getRaw()
            if local_fs.isDirectory(target._path) or not local_fs.rename(
                self._path, target._path
            ):
                raise OSError(f"Cannot move {self} to {target}")
        else:
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(self._path, target._path, options)


class TemporaryFolder:
    """A new, uniquely named temporary directory. This is the only kind of path that the library deletes."""

    def __init__(self, parent: SharedPath):
        self.path = parent / f"hirefunnel-{uuid4().hex}"
        self._fs, self._made = self.path._fs, self.path._path
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
