"""File and folder operations on any Hadoop-compatible file system."""

import json
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop FileSystem and Path objects for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a URI, with special characters escaped."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def require_absent(self) -> None:
        """Fail fast if the path exists, to avoid computing a result that cannot be saved."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists; choose a new folder")

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        file_system, path = folder.resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return folder

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        self.require_absent()
        file_system, path = self.resolve()
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"Could not publish {self.path}")

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def read_bytes(self) -> bytes:
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
