"""Path helpers for any file system the cluster is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a random directory name that is unique across runs."""
    return uuid.uuid4().hex[:16]


class ClusterPath:
    """A path accessed through Hadoop's FileSystem API. Use it for listings and small metadata files, not row data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, child: str) -> ClusterPath:
        return ClusterPath(self._spark, f"{self}/{child}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        child_names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in child_names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> OwnedFolder:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = OwnedFolder(self._spark, str(self), prefix)
        temp_dir.make_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    def move_to(self, target: ClusterPath) -> None:
        """Rename this path to `target`, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnedFolder(ClusterPath):
    """A uniquely named subdirectory owned by the current run. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{generate_unique_name()}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
