"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in a path for readers that accept patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Wrapper for the Hadoop file system of `root`. Intended for listings, headers and markers, not bulk data."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def absolute_path(self, path: str) -> str:
        """Return the absolute path without scheme or host."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def address(self, path: str) -> str:
        """Return the fully qualified path, with scheme and host, so it resolves identically on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder under `parent` and delete it on exit."""
        temp_path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self.make_folder(temp_path)
        try:
            yield temp_path
        finally:
            self._system.delete(self._path(temp_path), True)

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to `folder`."""
        statuses = (
            self._system.globStatus(self._path(f"{literal_path(folder)}/{pattern}"))
            or []
        )
        return [
            "/".join(status.getPath().toString().split("/")[-pattern.count("/") - 1 :])
            for status in statuses
        ]

    def move_once(self, path: str, target: str) -> None:
        """Rename a folder idempotently, doing nothing if the source no longer exists."""
        if self.exists(path):
            self.make_folder(target.rpartition("/")[0])
            if not self._system.rename(self._path(path), self._path(target)):
                raise OSError(f"Could not move {path} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        folder, name = path.rsplit("/", 1)
        temp_path = self._path(f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path):
            raise FileExistsError(path)
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not publish {path}")
