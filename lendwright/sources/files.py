"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._file_system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._file_system.makeQualified(hadoop_path).toString()

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names of this directory or `subdir`, or `[]` if it is missing."""
        if not self.holds(subdir):
            return []
        entries = self._file_system.listStatus(self._locate(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, name: str) -> None:
        self._file_system.mkdirs(self._locate(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.holds(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._file_system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. If writers race to create it, only one succeeds."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.getScheme() != "file":
            self.move(temp_name, name)
            return
        # A local rename could overwrite a concurrent writer's file; a hard link fails instead.
        os.link(*(self._locate(file).toUri().getPath() for file in (temp_name, name)))
        self.remove(temp_name)

    def remove(self, name: str) -> None:
        """Delete a path recursively. Use only on uniquely named paths the current job created."""
        self._file_system.delete(self._locate(name), True)
