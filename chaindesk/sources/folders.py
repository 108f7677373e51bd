"""Directory operations on the cluster's shared file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def touch(self, name: str) -> None:
        """Create an empty file in this directory."""
        file_system, path = (self / name).resolve()
        file_system.create(path, False).close()

    def children(self) -> list[str]:
        file_system, path = self.resolve()
        return (
            [child.getPath().getName() for child in file_system.listStatus(path)]
            if self.exists()
            else []
        )

    def move_to(self, target: "Folder") -> None:
        file_system, path = self.resolve()
        if not file_system.rename(path, target.resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this directory."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"
