"""Directory operations built on the Hadoop FileSystem API, so they work with any path that Spark can read."""

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems that support atomic create-if-absent: via a hard link locally, via a rename elsewhere.
_ATOMIC_CREATE_SCHEMES = ("file", "hdfs", "webhdfs", "swebhdfs", "abfs", "abfss")


class Folder:
    """A directory on cluster storage. Names are relative paths, and ``folder / name`` returns the full path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def _at(self, name: str):
        return self._path_class(self / name)

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, for code that doesn't use Hadoop's defaults."""
        return self._system.makeQualified(self._at("")).toUri().toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._system.isFile(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base name of every path that matches a glob pattern."""
        matches = self._system.globStatus(self._at(pattern)) or []
        return [matches[index].getPath().getName() for index in range(len(matches))]

    def count(self, pattern: str) -> int:
        return len(self._system.globStatus(self._at(pattern)) or [])

    def size(self, name: str = "") -> int:
        """Return the total size of a file or directory in bytes."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def make(self, name: str = "") -> None:
        self._system.mkdirs(self._at(name))

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._at(source), self._at(target)):
            raise OSError(f"cannot move {self / source} to {self / target}")

    def remove(self, name: str) -> int:
        """Recursively delete a path and return its size in bytes. Use only on paths that the caller wrote."""
        size = self.size(name)
        self._system.delete(self._at(name), True)
        return size

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @property
    def publishes_exclusively(self) -> bool:
        """Whether exactly one of two concurrent writers to a path succeeds. On most object stores both may."""
        return (
            self._system.resolvePath(self._at("")).toUri().getScheme()
            in _ATOMIC_CREATE_SCHEMES
        )

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a file with the given text. Raises FileExistsError if the path already exists."""
        if self.exists(name):
            raise FileExistsError(self / name)
        suffix = f".{uuid.uuid4().hex}.draft"
        temp_path = self._at(name + suffix)
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            temp_uri = self._system.resolvePath(temp_path).toUri()
            if temp_uri.getScheme() == "file":
                # Use a hard link because a local rename would overwrite an existing file.
                os.link(temp_uri.getPath(), temp_uri.getPath().removesuffix(suffix))
            else:
                self.move(name + suffix, name)
        except (OSError, Py4JJavaError) as error:
            if self.exists(name):
                raise FileExistsError(self / name) from error
            raise
        finally:
            self._system.delete(temp_path, False)
