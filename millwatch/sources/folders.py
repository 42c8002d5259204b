"""Directory operations on any file system that Spark can write to: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for small-file operations that DataFrames do not offer. It never deletes paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(self._settings)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme and authority that tasks require."""
        return self._files.makeQualified(self._at(".")).toString()

    def exists(self) -> bool:
        return self.has(".")

    def create(self) -> None:
        self._files.mkdirs(self._at("."))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._at(name))

    def row_groups(self, name: str) -> int:
        """Return the number of row groups in a Parquet file, which limits its read parallelism."""
        reader = self._jvm.org.apache.parquet.hadoop.ParquetFileReader
        with closing(reader.open(self._settings, self._at(name))) as file:
            return file.getRowGroups().size()

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subdir))
        )

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def parquet_files(self, subdir: str = ".") -> list[str]:
        return [
            name
            for name in self.names(subdir)
            if name.startswith("part-") and name.endswith(".parquet")
        ]

    def put_in_place(self, source: str, name: str) -> None:
        """Atomically rename ``source`` to ``name``, overwriting any existing file. Readers never see partial data."""
        fs = self._jvm.org.apache.hadoop.fs
        target = self._files.makeQualified(self._at(name))
        options = self._gateway.new_array(fs.Options.Rename, 1)
        options[0] = fs.Options.Rename.OVERWRITE
        self._files.mkdirs(target.getParent())
        fs.FileContext.getFileContext(target.toUri(), self._settings).rename(
            self._at(source), target, options
        )
