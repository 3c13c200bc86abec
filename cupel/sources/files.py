"""Utilities for folders and small metadata files on any file system that Spark can access."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on the cluster's shared storage. This class never deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def sql_text(self) -> str:
        """The path as an escaped SQL string literal."""
        return "'" + self.path.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop `FileSystem` and `Path` objects for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> "Location":
        """Return the fully qualified location, including the scheme, as the catalog records it."""
        fs, path = self.resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def make_folder(self) -> None:
        fs, path = self.resolve()
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to `target`, which must not already exist."""
        fs, path = self.resolve()
        if target.exists() or not fs.rename(path, target.resolve()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file in this folder."""
        fs, path = (self / name).resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, value: Any) -> None:
        """Atomically write a JSON file to this folder, failing if it already exists."""
        fs, target_path = (self / name).resolve()
        _, temp_path = (self / f".{uuid.uuid4().hex}").resolve()
        stream = fs.create(temp_path)
        try:
            stream.write(bytearray(json.dumps(value) + "\n", "utf-8"))
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
