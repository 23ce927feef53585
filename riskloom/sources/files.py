"""Minimal file operations for tables, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """Lists and renames directories, and reads or atomically writes small text files. Never deletes."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, in the form Spark reports for input files."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file at `path`, which must not already exist."""
        fs, final_path = self._resolve(path)
        temp_path = final_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise FileExistsError(f"another writer has already published {path}")

    def rename(self, path: str, new_path: str) -> None:
        """Rename a directory. The destination must not already exist."""
        (fs, src), (_, dst) = self._resolve(path), self._resolve(new_path)
        fs.mkdirs(dst.getParent())
        if fs.exists(dst) or not fs.rename(src, dst):
            raise OSError(f"{path} can't be renamed to {new_path}")

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _matches(self, pattern: str):
        fs, hadoop_path = self._resolve(pattern)
        statuses = fs.globStatus(hadoop_path)
        return [] if statuses is None else statuses
