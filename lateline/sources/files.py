"""Storage-agnostic file operations through the Hadoop FileSystem API that Spark uses."""

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "StoragePath | None" = None
    ):
        """If ``parent`` is given, ``path`` is relative to it and its file system is reused to avoid another lookup."""
        self._spark = spark
        self._text = f"{parent}/{path}" if parent else path
        self._path_class = (
            parent._path_class if parent else spark._jvm.org.apache.hadoop.fs.Path
        )
        self._path = self._path_class(self._text)
        self._system = (
            parent._system
            if parent
            else self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, name, parent=self)

    def absolute(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its own directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_empty(self) -> bool:
        return not (
            self.exists() and self._system.listStatusIterator(self._path).hasNext()
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def mean_file_size(self) -> float | None:
        """Return the mean size in bytes of the files under the directory, or None if there are none."""
        summary = self.exists() and self._system.getContentSummary(self._path)
        return (
            summary.getLength() / summary.getFileCount()
            if summary and summary.getFileCount()
            else None
        )

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each non-hidden file in the directory."""
        return [status.getLen() for _, status in self._entries()]

    def names(self) -> list[str]:
        """List the directory's entries, oldest first, skipping hidden ones as Spark's readers do."""
        return [name for name, _ in self._entries()] if self.exists() else []

    def entries_absent_from(self, target: "StoragePath") -> Iterator[str]:
        """Yield the relative paths to move to merge this directory into ``target``. New subdirectories move whole."""
        for name, status in self._entries():
            if status.isDirectory() and (target / name).exists():
                yield from (
                    f"{name}/{subpath}"
                    for subpath in (self / name).entries_absent_from(target / name)
                )
            else:
                yield name

    def move_to(self, target: "StoragePath") -> None:
        """Rename to ``target`` without overwriting. The target's parent directory must exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_json(self) -> dict:
        return json.loads(self.read_bytes())

    def write_json(self, content: dict) -> None:
        self.write_bytes(json.dumps(content, sort_keys=True).encode())

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so that readers never see a partial write."""
        temp_path = StoragePath(
            self._spark, f"{self._text.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def _entries(self) -> list[tuple]:
        entries = (
            (status.getPath().getName(), status)
            for status in self._system.listStatus(self._path)
        )
        visible_entries = [
            (name, status)
            for name, status in entries
            if not name.startswith(("_", "."))
        ]
        return sorted(visible_entries, key=lambda entry: entry[1].getModificationTime())


class UniqueFolder(StoragePath):
    """A directory with a unique random name. Only these directories, created by this process, support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        self._system.delete(self._path, True)
