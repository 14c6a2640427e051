"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A ``pathlib``-like wrapper around a Hadoop path, for operations that Spark's readers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the modification time (epoch ms) of this file or this folder's newest entry."""
        mtimes = (
            status.getModificationTime() for status in self._fs.listStatus(self._path)
        )
        return max(mtimes, default=0)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._text)

    def publish_copy_of(self, source: SharedPath) -> None:
        """Atomically overwrite this file with ``source``, so readers never see a partial copy."""
        jvm = self._spark._jvm
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        hadoop = jvm.org.apache.hadoop.fs
        temp_path = hadoop.Path(self._path.getParent(), f"_{uuid4().hex}.draft")
        hadoop.FileUtil.copy(
            source._fs, source._path, self._fs, temp_path, False, hadoop_conf
        )
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(self._fs.getUri(), hadoop_conf)
        context.rename(temp_path, self._path, options)

    def create_temporary_folder(self) -> None:
        """Create this folder, which must not exist, and delete it when the application exits."""
        self._create_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def borrowed(self) -> Iterator[None]:
        """Create this folder, which must not exist, and delete it when the context exits."""
        self._create_folder()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)

    def _create_folder(self) -> None:
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(self._text)
