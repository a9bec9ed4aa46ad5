"""File and directory operations via the Hadoop FileSystem API, for any path Spark can read."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def is_complete(self) -> bool:
        """Return whether a Spark write to this directory has committed."""
        return (self / "_SUCCESS").exists()

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this path. Intended for small files."""
        stream = self._fs.create(self._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def find(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each entry matching a glob, keyed by relative path."""
        depth = pattern.count("/") + 1
        return {
            "/".join(entry.getPath().toString().split("/")[-depth:]): entry.getLen()
            for entry in self._fs.globStatus((self / pattern)._hadoop_path)
        }

    def partition_values(self, name: str) -> list[str]:
        """Return the sorted values of the ``name=value`` partition directories."""
        return sorted(path.split("=", 1)[1] for path in self.find(f"{name}=*"))

    def completed(self, name: str) -> list[int]:
        """Return the sorted integer values of the committed ``name=value`` partitions."""
        markers = self.find(f"{name}=*/_SUCCESS")
        return sorted(int(path.split("/")[0].split("=", 1)[1]) for path in markers)


class OwnedFolder(Folder):
    """A directory created by this instance. Only these support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
