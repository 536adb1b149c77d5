"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A path wrapper for file system operations that Spark's readers and writers do not offer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._files = self._files
        return child

    @property
    def pattern(self) -> str:
        """The path with glob metacharacters escaped, so that it matches literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._hadoop_path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The OS path if it is local and ASCII-only (so locale-independent), otherwise None."""
        uri = self._files.makeQualified(self._hadoop_path).toUri()
        return (
            uri.getPath()
            if uri.getScheme() == "file" and uri.getPath().isascii()
            else None
        )

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def child_names(self) -> list[str]:
        """Return the sorted directory entry names, fetched from the JVM as a single string."""
        if not self.exists():
            return []
        paths = self._java("fs.FileUtil").stat2Paths(
            self._files.listStatus(self._hadoop_path)
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def children(self) -> list[Folder]:
        return [self / name for name in self.child_names()]

    def rename(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def set_modified(self, epoch_millis: int) -> None:
        self._files.setTimes(self._hadoop_path, epoch_millis, -1)

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def read_parquet(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.pattern)

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        self.overwrite_text(temp_name, text)
        (self / temp_name).rename(self / name)

    def overwrite_text(self, name: str, text: str) -> None:
        """Overwrite a small file in place. Not atomic: a crash may leave it incomplete."""
        stream = self._files.create((self / name)._hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile((self / name)._hadoop_path)

    def _java(self, hadoop_class: str):
        return _get_java_class(self.spark._jvm, f"org.apache.hadoop.{hadoop_class}")

    @cached_property
    def _hadoop_path(self):
        return self._java("fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScopedFiles:
    """The output files of one Spark write, uniquely prefixed so they can be deleted selectively."""

    def __init__(self) -> None:
        self._name = uuid.uuid4().hex
        self.naming = {"mapreduce.output.basename": self._name}

    def remove_from(self, folder: Folder, with_folder: bool) -> None:
        """Delete this write's files and, if ``with_folder`` is set, the now-empty directory."""
        statuses = folder._files.globStatus(
            folder._java("fs.Path")(f"{folder.pattern}/{self._name}-*")
        )
        if not statuses:
            raise FileNotFoundError(f"nothing was written to {folder.path}")
        for status in statuses:
            folder._files.delete(status.getPath(), False)
        if with_folder:
            folder._files.delete(folder._hadoop_path, False)


class ScopedFolder(Folder):
    """A uniquely named directory that this object creates and can therefore safely delete."""

    def __init__(self, parent: Folder, prefix: str = "") -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")
        self._markers: list[str] = []
        self.create()

    def mark(self, name: str) -> None:
        super().mark(name)
        self._markers.append(name)

    def remove(self) -> None:
        """Delete the directory, markers first, so a crash never leaves markers on partial data."""
        for name in self._markers:
            self._files.delete((self / name)._hadoop_path, False)
        self._files.delete(self._hadoop_path, True)


@lru_cache(maxsize=8)
def _get_java_class(jvm, name: str):
    """Look up a JVM class. Cached because the lookup is slower than most file operations."""
    return getattr(jvm, name)
