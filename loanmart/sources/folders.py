"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. Paths are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(root)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the paths that match a glob."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob, which may span multiple directory levels."""
        return len(self._fs.globStatus(self._path(pattern)) or [])

    def read_json(self, name: str, default: Any = None) -> Any:
        path = self._path(name)
        if not self._fs.exists(path):
            return default
        stream = self._fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.create_bytes(name, json.dumps(value).encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create or replace a file by writing a temporary file and renaming it."""
        temp_path = self._path(f"{name}.draft")
        path = self._path(name)
        stream = self._fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(path):
            self._rename_over(temp_path, path)
        elif not self._fs.rename(temp_path, path):
            raise OSError(f"could not create {name} in {self._root}")

    def is_local_disk(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._path(name), epoch_millis, -1)

    def new_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit."""
        path = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted on context exit."""
        path = self.new_subfolder(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._new_path(path), True)

    @contextmanager
    def working_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a subfolder and yield its name, deleting it only if the `with` block succeeds."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        yield name
        self._fs.delete(self._path(name), True)

    def _rename_over(self, source, target) -> None:
        """Rename with overwrite, since a plain rename fails if the target exists."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(source, target, options)

    def _path(self, name: str):
        return self._new_path(self._root, name)
