"""Small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory of small, immutable text files."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_of = sc._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the names of fully written files, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return [name for name in names if not name.startswith("_")]

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._path, name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_of(self._path, f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path_of(self._path, name)
        ):
            raise FileExistsError(f"{self._path.toString()}/{name} already exists")
